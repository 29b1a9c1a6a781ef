"""Recommended Spark session configuration for these jobs. The settings affect performance only, not results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let adaptive query execution split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Processing descriptions takes about a second per MB, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming and iterative jobs reuse more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds one entry per product indefinitely, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression takes longer than building the plans themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with :data:`RECOMMENDED_SETTINGS` applied. The caller sets master, memory and directories."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
