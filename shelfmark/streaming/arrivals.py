"""Streaming sources for product files, and helpers for micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from shelfmark.limits import BATCH_BYTES
from shelfmark.sources import folders
from shelfmark.sources.products import LABELLED_ROLES, UNLABELLED_ROLES, stored_columns
from shelfmark.sources.scratch import materialise, scratch_scope
from shelfmark.taxonomy import Taxonomy

# Each column's data type, and the sentinel value that Spark reads when a file is missing the column.
COLUMN_TYPES = {
    "scan_cd": (LongType(), "-9223372036854775807L"),
    "updated_at": (TimestampNTZType(), "TIMESTAMP_NTZ '0001-02-03 04:05:06.789'"),
}
TEXT_TYPE = (StringType(), "'(shelfmark: no such column)'")


def labelled_stream(
    spark: SparkSession,
    input_dir: str,
    taxonomy: Taxonomy,
    desc_type: str = "partial",
    **options,
) -> DataFrame:
    """Stream labelled rows from Parquet files in ``input_dir``. ``options`` are passed to Spark's file source.

    If a file is missing a column that the job reads, its batch fails before anything is written.
    """
    return _product_stream(
        spark, input_dir, taxonomy, desc_type, LABELLED_ROLES, options
    )


def unlabelled_stream(
    spark: SparkSession,
    input_dir: str,
    taxonomy: Taxonomy,
    desc_type: str = "partial",
    **options,
) -> DataFrame:
    """Like :func:`labelled_stream`, for unlabelled rows."""
    return _product_stream(
        spark, input_dir, taxonomy, desc_type, UNLABELLED_ROLES, options
    )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], output_dir: str
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its ID, then deletes the batch's scratch tables.

    For a streaming aggregation, a batch contains the updated groups. Each batch is materialised first and read back in
    the application's session. This ensures the stream's state is updated exactly once, whatever ``handler`` does, and
    lets ``handler`` use adaptive query execution for skewed joins, which is disabled in a stateful stream's session.

    Batch IDs are only meaningful within one checkpoint, so ``output_dir``, where ``handler`` writes, is bound to the
    checkpoint that first wrote to it. A stream with a new or lost checkpoint fails without modifying the output.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _claim_output(spark, output_dir, batch_id)
        with scratch_scope(spark):
            handler(materialise(batch_df, "batch", reader=spark), batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def catch_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this ``checkpoint_dir``, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def _claim_output(spark: SparkSession, output_dir: str, batch_id: int) -> None:
    query_marker = (
        f"_stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if folders.exists(spark, f"{output_dir}/{query_marker}"):
        return
    # Existing output without a marker may belong to this query, unless this is its first batch.
    if folders.glob_paths(spark, f"{output_dir}/{'_stream-*' if batch_id else '*'}"):
        raise ValueError(
            f"{output_dir} was written under another checkpoint; restore that, or use a new output folder"
        )
    folders.touch(spark, f"{output_dir}/{query_marker}")


def _product_stream(
    spark: SparkSession,
    input_dir: str,
    taxonomy: Taxonomy,
    desc_type: str,
    roles: tuple[str, ...],
    options: dict,
) -> DataFrame:
    schema, checked_cols = StructType(), []
    for role, column in zip(
        [*roles, "updated_at"],
        [*stored_columns(taxonomy, desc_type, roles), "updated_at"],
    ):
        data_type, sentinel = COLUMN_TYPES.get(role, TEXT_TYPE)
        schema.add(column, data_type, metadata={"EXISTS_DEFAULT": sentinel})
        error_expr = raise_error(
            lit(f"a file of table {input_dir} lacks the column {column}")
        )
        checked_cols.append(
            when(col(column) == expr(sentinel), error_expr)
            .otherwise(col(column))
            .alias(role)
        )
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": BATCH_BYTES.of(spark)}
    )
    return (
        spark.readStream.schema(schema)
        .options(**(rate_limit | options))
        .parquet(input_dir)
        .select(*checked_cols)
    )
