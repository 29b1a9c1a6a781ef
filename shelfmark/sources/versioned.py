"""A keyed merge-on-read table that supports upserts, backed by plain Parquet directories."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from shelfmark.operators.grouping import first_per, union_all
from shelfmark.sources import folders
from shelfmark.sources.buckets import prune_buckets, assign_buckets

VERSION_FOLDER = re.compile(r"/(full|changes)-(\d+)/_SUCCESS$")


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write adds a version directory with either a full snapshot or a delta of changed rows.

    Readers take the latest row per key and ignore uncommitted versions, so a job that fails mid-write leaves the
    table unchanged. Writing the latest version again is a no-op. Versions older than the latest ``full`` snapshot
    are no longer read and can be cleaned up by a retention policy.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    # Maximum number of deltas. An upsert that would exceed it compacts the table instead, to keep reads fast.
    most_changes: int = 8
    # The key column to bucket rows by.
    bucket_by: str | None = None
    # A column that is null only in tombstone rows, which mark their key as deleted.
    deleted_without: str | None = None

    def read(self, near: DataFrame | None = None) -> DataFrame | None:
        """Return the table's current rows, or ``None`` if it has never been written.

        If ``near`` is given, read only the buckets that its ``bucket_by`` values hash to.
        """
        layer_paths = self._layers()
        return (
            self._newest(self._read_layers(layer_paths, near)) if layer_paths else None
        )

    def next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new full snapshot. It may be derived from the table itself."""
        self._write(df, "full", self.next_version())

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key. Keys in ``df`` must be unique.

        Streaming queries pass their batch ID as ``version``. Only the last batch is ever replayed, so an older ID
        means the checkpoint was lost. That raises an error, since skipping the batch would silently lose data.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self.path} is at version {next_version - 1} and cannot go back to version {version}"
            )
        if version < next_version:
            return
        layer_paths = self._layers()
        if 0 < len(layer_paths) <= self.most_changes:
            self._write(df, "changes", version)
        else:
            self._write(
                self._newest([*self._read_layers(layer_paths), df]), "full", version
            )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        """Write a version with the ``_SUCCESS`` marker that readers rely on, even if the cluster disables markers."""
        df, bucket_col = (
            assign_buckets(df, self.bucket_by) if self.bucket_by else (df, None)
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            self._folder(kind, version), mode="overwrite", partitionBy=bucket_col
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:08d}"

    def _versions(self) -> dict[int, str]:
        markers = folders.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        return {
            int(match[2]): match[1]
            for match in map(VERSION_FOLDER.search, markers)
            if match
        }

    def _layers(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent deltas."""
        versions = self._versions()
        base_version = max(
            (version for version, kind in versions.items() if kind == "full"), default=0
        )
        return [
            self._folder(kind, version)
            for version, kind in sorted(versions.items())
            if version >= base_version
        ]

    def _read_layers(
        self, layer_paths: list[str], near: DataFrame | None = None
    ) -> list[DataFrame]:
        layer_dfs: list[DataFrame] = []
        for layer_path in layer_paths:
            df = self.spark.read.load(
                layer_path,
                format="parquet",
                schema=layer_dfs[0].schema if layer_dfs else None,
            )
            layer_dfs.append(
                prune_buckets(df, self.bucket_by, near) if self.bucket_by else df
            )
        return layer_dfs

    def _newest(self, layer_dfs: list[DataFrame]) -> DataFrame:
        """Merge the layers, keeping the latest row per key. The large base snapshot is only filtered, never ranked."""
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        changes_df = union_all(
            df.withColumn("_layer", lit(index)) for index, df in enumerate(delta_dfs)
        )
        latest_df = first_per(changes_df, self.key, [desc("_layer")]).drop("_layer")
        if self.deleted_without:
            latest_df = latest_df.dropna(subset=[self.deleted_without])
        changed_keys_df = changes_df.select(
            *(col(name).alias(f"_changed_{name}") for name in self.key)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_changed_{name}")) for name in self.key
        ]
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            latest_df
        )
