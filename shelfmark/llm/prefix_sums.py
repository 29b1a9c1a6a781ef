"""Distributed cumulative sums over groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright, struct, zeroifnull

from shelfmark.llm.columns import with_lookup_struct, unused_name

RUN_BITS = 8


def with_suffix_sums(
    df: DataFrame,
    sum_exprs: Mapping[str, Column],
    group_cols: Sequence[str],
    position_col: str,
    levels: int,
) -> DataFrame:
    """Add a column per entry in ``sum_exprs``, summed over the rows in the same group with a higher ``position_col``.

    ``position_col`` must be an integer that is unique within its group. Rows are summed in buckets of 256 positions,
    the bucket subtotals in buckets of 256 buckets, and so on for ``levels`` levels. Only a group's top-level subtotals
    are processed in a single task.
    """
    bucket_col = unused_name("run")
    offsets_col = unused_name("offsets")
    df = df.withColumn(
        bucket_col, shiftright(position_col, RUN_BITS) if levels else lit(0)
    )
    window = (
        Window.partitionBy(*group_cols, bucket_col)
        .orderBy(desc(position_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed_df = df.withColumns(
        {name: zeroifnull(F.sum(expr).over(window)) for name, expr in sum_exprs.items()}
    )
    if not levels:
        return summed_df.drop(bucket_col)
    subtotals_df = df.groupBy(*group_cols, bucket_col).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    subtotals_df = with_suffix_sums(
        subtotals_df,
        {name: col(name) for name in sum_exprs},
        group_cols,
        bucket_col,
        levels - 1,
    )
    summed_df = with_lookup_struct(
        summed_df,
        struct(*group_cols, bucket_col),
        subtotals_df,
        struct(*group_cols, bucket_col),
        offsets_col,
    )
    return summed_df.withColumns(
        {name: col(name) + col(offsets_col)[name] for name in sum_exprs}
    ).drop(bucket_col, offsets_col)
