"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.folders import resolve

PARQUET_OPTIONS = {
    # Scratch tables are read only a few times, so dictionary encoding is not worth the write cost.
    "parquet.enable.dictionary": False,
    # Downstream steps are often expensive per row. Small row groups let Spark split even one file across all cores.
    "parquet.block.size": 4 * 2**20,
}


class Scope:
    """Tracks the scratch tables written within one :func:`scratch_scope`."""

    def __init__(self, outer: "Scope | None") -> None:
        self.outer = outer
        self.paths: set[str] = set()

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a materialised table from this scope's cleanup, transferring it to the outer scope if any."""
        self.paths.remove(_paths[df])
        if self.outer:
            self.outer.paths.add(_paths[df])
        return df


_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a folder that is removed when the process ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return f"file://{_get_process_temp_dir().name}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/shelfmark-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialise(
    rows: DataFrame,
    purpose: str,
    *,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a Parquet table also
    supports column pruning and gives the optimiser accurate size statistics.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.options(**PARQUET_OPTIONS).parquet(
        path, mode="errorifexists", partitionBy=partition_by
    )
    if scope := _scope.get():
        scope.paths.add(path)
    materialised_df = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    )
    _paths[materialised_df] = path
    return materialised_df


def discard(df: DataFrame) -> None:
    """Delete a table returned by :func:`materialise` once it is no longer needed. No-op for other DataFrames."""
    if path := _paths.pop(df, None):
        _remove(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scope]:
    """On exit, delete the tables that :func:`materialise` wrote in this block. Use in jobs that store their results."""
    scope = Scope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for path in scope.paths:
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.delete(hadoop_path, True)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfmark-", ignore_cleanup_errors=True)
