"""Size thresholds used to select execution strategies. Each can be overridden in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer setting in the Spark session configuration, with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Data is broadcast only if its measured size is within this limit. Anything larger uses a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.shelfmark.broadcastBytes", 256 * 2**20)

# Approximate maximum rows per side when a large block is split into tiles.
TILE_ROWS = ConfigLimit("spark.shelfmark.tileRows", 16384)

# Target rows per bucket for tables that are read a few keys at a time.
BUCKET_ROWS = ConfigLimit("spark.shelfmark.bucketRows", 2**20)

# Approximate maximum bytes of input files per micro-batch when a stream processes a backlog.
BATCH_BYTES = ConfigLimit("spark.shelfmark.batchBytes", 16 * 2**30)

# Memory overhead per hash table entry, excluding its payload.
ENTRY_OVERHEAD_BYTES = 160


def fits_broadcast(df: DataFrame, row_bytes_expr: str) -> bool:
    """Return whether ``df`` fits the broadcast limit. ``row_bytes_expr`` is a SQL expression for one row's size."""
    n_bytes = (
        df.selectExpr(
            f"sum(zeroifnull({row_bytes_expr}) + {ENTRY_OVERHEAD_BYTES})"
        ).first()[0]
        or 0
    )
    return n_bytes <= BROADCAST_BYTES.of(df.sparkSession)
