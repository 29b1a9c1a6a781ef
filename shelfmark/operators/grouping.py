"""Grouping and join helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfmark.sources.scratch import materialise

Ordering = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rebalance_for_parallelism(rows: DataFrame) -> DataFrame:
    """Rebalance rows before expensive per-row work if there are too few input files to use all cores."""
    has_few_files = (
        0 < len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.hint("rebalance") if has_few_files else rows


def pad_groups(rows: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Add an otherwise null row for each value, so that grouping by ``column`` includes empty groups."""
    one_row = rows.sparkSession.range(1, numPartitions=1)
    return union_all(
        [rows, one_row.select(explode(array(*map(lit, values))).alias(column))]
    )


def sort_keys(order: Ordering) -> list[Column]:
    """Build sort expressions. By library convention, a plain column name sorts ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order]


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col`` if given.

    Spark also applies the ``row_number`` limit before the shuffle, so each input partition shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_keys(order))
    top_k = rows.withColumn("_rank", row_number().over(window)).filter(
        f"_rank <= {k:d}"
    )
    return (
        top_k.withColumnRenamed("_rank", rank_col) if rank_col else top_k.drop("_rank")
    )


def first_per(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_k_per_group(rows, keys, order, 1)


def merge_rows(rows: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Aggregate each group to one row, summing ``count_col`` and taking the minimum of every other column."""
    other_cols = [column for column in rows.columns if column not in (*keys, count_col)]
    return rows.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col),
        *(F.min(column).alias(column) for column in other_cols),
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that picks the ``value_col`` with the highest ``count_col``. Ties go to the lowest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to a table with few rows per key, so that adaptive query execution can split hot keys.

    Spark only splits a skewed partition if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. A join adjacent to an aggregation on the same key meets neither condition and would send
    the hot key to a single task. Adding the key's hash to the join keys gives the join its own partitioning.
    """
    keys = [f"_lookup_{name}" for name in on]
    left_hash, lookup_hash = (
        xxhash64(*(col(name).cast("string") for name in names)) for names in (on, keys)
    )
    join_conditions = [
        left_hash == lookup_hash,
        *(col(name) == col(key) for name, key in zip(on, keys)),
    ]
    return rows.join(
        lookup.withColumnsRenamed(dict(zip(on, keys))), join_conditions, how
    ).drop(*keys)


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Null keys never match."""
    return lookup_join(rows, other.select(*on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return lookup_join(rows, other.select(*on).distinct(), on, "left_anti")


def with_running_total(
    rows: DataFrame,
    value_col: str,
    keys: Sequence[str],
    bucket: Column,
    order: Ordering,
) -> DataFrame:
    """Add ``preceding``, the sum of ``value_col`` over a group's earlier rows, and ``total``, its sum over the group.

    A plain window would sort each group in a single task. Instead, ``bucket`` splits the sort order into a bounded
    number of contiguous, moderately sized ranges. Rows are summed within each bucket, and only the bucket subtotals
    are summed across the group. Both steps read the same materialised copy of the input.
    """
    rows = materialise(rows, "running-total").withColumn(
        "_bucket", struct(*keys, bucket.alias("position"))
    )
    group_window = Window.partitionBy(*(f"_bucket.{key}" for key in keys))
    preceding_buckets = group_window.orderBy("_bucket.position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        rows.groupBy("_bucket")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            "_bucket",
            zeroifnull(F.sum("_subtotal").over(preceding_buckets)).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    preceding_rows = (
        Window.partitionBy("_bucket")
        .orderBy(*sort_keys(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("preceding", zeroifnull(F.sum(value_col).over(preceding_rows)))
        .join(offsets, "_bucket")
        .withColumn("preceding", col("preceding") + col("_offset"))
        .drop("_bucket", "_offset")
    )
