"""Tables hash-partitioned into buckets by key, so that small lookups scan only a few files."""

import math
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, pmod, xxhash64

from shelfmark.limits import BUCKET_ROWS
from shelfmark.operators.grouping import semi_join
from shelfmark.sources import folders
from shelfmark.sources.scratch import materialise

# The partition column name encodes the bucket count, so readers need no other metadata.
BUCKET_PREFIX = "bucket_of_"

# Maximum number of partition directories. Beyond this, the bucket size grows instead.
MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class Buckets:
    """A stored table partitioned with :func:`assign_buckets`."""

    stored: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Buckets":
        """Bucket ``df`` by ``key`` and materialise it in scratch storage."""
        df, bucket_col = assign_buckets(df, key)
        return cls(materialise(df, "buckets", partition_by=bucket_col), key)

    @classmethod
    def kept_in(cls, cache_dir: str, df: DataFrame, key: str) -> "Buckets":
        """Cache a bucketed copy of ``df`` under ``cache_dir``, reusing it while the input files are unchanged."""
        spark = df.sparkSession
        input_files = df.inputFiles()
        if not input_files:
            return cls.of(df, key)
        files_df = spark.read.load(
            [unquote(file) for file in input_files], format="binaryFile"
        )
        fingerprint = files_df.agg(
            F.hex(bit_xor(xxhash64("path", "modificationTime", "length")))
        ).first()[0]
        markers = folders.glob_paths(spark, f"{cache_dir}/{fingerprint}-*/_complete")
        path = (
            markers[0].removesuffix("/_complete")
            if markers
            else f"{cache_dir}/{fingerprint}-{uuid.uuid4().hex}"
        )
        if not markers:
            bucketed_df, bucket_col = assign_buckets(df, key)
            bucketed_df.write.parquet(
                path, mode="errorifexists", partitionBy=bucket_col
            )
            folders.touch(spark, f"{path}/_complete")
        return cls(spark.read.schema(df.schema).parquet(path), key)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        return prune_buckets(self.stored, self.key, keys_df)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        return semi_join(self.near(keys_df), keys_df, [self.key])


def assign_buckets(df: DataFrame, key: str) -> tuple[DataFrame, str | None]:
    """Return ``df`` with a bucket partition column, and that column's name, or ``(df, None)`` if one bucket is enough."""
    n_buckets = min(
        math.ceil(df.count() / BUCKET_ROWS.of(df.sparkSession)), MAX_BUCKETS
    )
    if n_buckets <= 1:
        return df, None
    bucket_col = f"{BUCKET_PREFIX}{n_buckets}"
    return (
        df.withColumn(bucket_col, _bucket(key, n_buckets)).hint(
            "rebalance", bucket_col
        ),
        bucket_col,
    )


def prune_buckets(df: DataFrame, key: str, keys_df: DataFrame | None) -> DataFrame:
    """Filter to the buckets for the keys in ``keys_df`` (all buckets if ``None``) and drop the partition column."""
    bucket_col = df.columns[-1]
    if not bucket_col.startswith(BUCKET_PREFIX):
        return df
    if keys_df is not None:
        bucket_ids = (
            keys_df.select(_bucket(key, int(bucket_col.removeprefix(BUCKET_PREFIX))))
            .distinct()
            .collect()
        )
        df = df.filter(
            expr(
                f"{bucket_col} IN ({', '.join(str(row[0]) for row in bucket_ids) or 'NULL'})"
            )
        )
    return df.drop(bucket_col)


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(n_buckets)).cast("int")
