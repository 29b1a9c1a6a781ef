"""Convert timestamped observations into validity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    hour,
    lag,
    last,
    lead,
    struct,
    to_date,
    when,
)


def build_validity_periods(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of equal values for a key, with ``valid_from``, ``valid_to`` and the ``previous`` value.

    The input must have one observation per key and timestamp, without nulls. A window partitioned only by key would
    sort a key's entire history in one task. Instead, runs are detected per minute, and only each minute's first and
    last run, which may cross the minute boundary, are merged in a window over the key.
    """
    minute = struct(to_date(time_col), hour(time_col), F.minute(time_col))
    minute_window = Window.partitionBy(key_col, "_minute").orderBy(time_col)
    runs = (
        observations.withColumn("_minute", minute)
        .withColumn("previous", lag(value_col).over(minute_window))
        .filter(~col("previous").eqNullSafe(col(value_col)))
        .withColumn("valid_to", lead(time_col).over(minute_window))
    )
    is_interior_run = col("previous").isNotNull() & col("valid_to").isNotNull()

    key_window = Window.partitionBy(key_col).orderBy(time_col)
    has_changed = ~col("previous").eqNullSafe(col(value_col))
    next_change = when(has_changed, col(time_col)).otherwise(col("valid_to"))
    merged_boundary_runs = (
        runs.filter(~is_interior_run)
        .withColumn("previous", coalesce("previous", lag(value_col).over(key_window)))
        .withColumn(
            "valid_to",
            coalesce(
                "valid_to",
                last(next_change, ignorenulls=True).over(
                    _following_rows_window(key_col, time_col)
                ),
            ),
        )
        .filter(has_changed)
    )
    periods = runs.filter(is_interior_run).unionByName(merged_boundary_runs)
    return periods.select(
        key_col, col(time_col).alias("valid_from"), "valid_to", value_col, "previous"
    )


def _following_rows_window(key_col: str, time_col: str):
    """Return a window over a key's later rows, with the nearest row last.

    The order is descending because Spark evaluates growing frames in linear time, but not shrinking frames.
    """
    return (
        Window.partitionBy(key_col)
        .orderBy(desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
