"""Table stores backed by a file system directory or a Spark catalog."""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.sources import folders
from shelfmark.sources.scratch import materialise, scratch_scope


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns`` (case-insensitive); otherwise raise :class:`MissingColumnError`."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"table {name} lacks the column(s) {', '.join(missing)}"
        )
    return df


class Store(ABC):
    """Interface for reading and writing tables by name."""

    spark: SparkSession

    @abstractmethod
    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` skips schema inference in file-based stores."""

    @abstractmethod
    def write(self, df: DataFrame, name: str, mode: str) -> None:
        """Write a table with the given Spark save mode, creating it if needed."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def replace(self, df: DataFrame, name: str) -> None:
        """Overwrite the table with ``df``, which may be derived from it. If ``df`` fails, the table is unchanged."""


@dataclass(frozen=True)
class FolderStore(Store):
    """Stores each table as a file or directory at ``<root>/<name>.<file_format>``."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.file_format}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(
            self.path(name), format=self.file_format, schema=schema
        )

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        df.write.save(self.path(name), format=self.file_format, mode=mode)

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Write to a staging path and swap it in on success. The previous version is kept in ``_versions``."""
        version_prefix = f"{self.root}/_versions/{name}-{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}"
        df.write.save(
            f"{version_prefix}-next", format=self.file_format, mode="errorifexists"
        )
        if table_existed := self.has(name):
            folders.rename(self.spark, self.path(name), f"{version_prefix}-replaced")
        try:
            folders.rename(self.spark, f"{version_prefix}-next", self.path(name))
        except BaseException:
            if table_existed:
                folders.rename(
                    self.spark, f"{version_prefix}-replaced", self.path(name)
                )
            raise


@dataclass(frozen=True)
class CatalogStore(Store):
    """Stores tables as ``<namespace>.<name>``, where the namespace is ``database`` or ``catalog.database``.

    Supports any warehouse that is registered with the session as a catalog.
    """

    spark: SparkSession
    namespace: str

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        df.write.saveAsTable(f"{self.namespace}.{name}", mode=mode)

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def replace(self, df: DataFrame, name: str) -> None:
        """Materialise ``df``, then overwrite the table. Atomicity depends on the catalog's table format."""
        with scratch_scope(self.spark):
            self.write(materialise(df, "replacement"), name, "overwrite")
