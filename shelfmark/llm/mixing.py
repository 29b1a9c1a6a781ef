"""Mix the sources of a corpus to target weights using systematic sampling.

Each document occupies an interval in its source's cumulative sum of expected copies. The intervals are shifted by one
random offset per source, and a document is sampled once for every integer in its interval. Its copy count is therefore
the expected count, rounded up or down. Documents are ordered by descending size so that rounding errors cancel: each
source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.llm.columns import with_lookup_struct, unused_name, word_count
from shelfmark.llm.prefix_sums import with_suffix_sums
from shelfmark.operators.grouping import with_running_total
from shelfmark.sources.scratch import materialise

# Salt documents of the same source and size into 2^14 cells (hash buckets), so even heavy duplication is spread over
# many tasks.
CELL_BITS = 14

# Expected copies use fixed-point integers, so sums are exact regardless of summation order.
UNITS_PER_COPY = 10**12


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return one ``source, weight`` row per source, assigning ``weight_cycle`` round-robin in name order, nulls last.

    Sources can have high cardinality (e.g. web domains), so they are ranked within range partitions and only the
    per-partition counts are combined globally.
    """
    sources = (
        docs.select("source").distinct().repartitionByRange(asc_nulls_last("source"))
    )
    sources = sources.withColumns({"range": spark_partition_id(), "n_sources": lit(1)})
    ranked = with_running_total(sources, "n_sources", [], col("range"), ["source"])
    weight_index = (col("preceding") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size column, computed from ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight, with each target capped at ``max_epochs`` times
    its source's size. Any excess from capped sources is redistributed among the others in the same way.
    """
    sources = materialise(sources, "sources")
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns; see :func:`with_source_targets` for ``share`` and ``max_epochs``.
    Sizes are word counts, unless ``size`` gives another measure such as a token count. Also adds the document's
    ``size``, its source's ``source_size`` and ``target``, and ``taken``, which is size times copies.

    The result is deterministic for the same rows and seed. Null text has size 0, and a null source is treated as a
    regular source. Sources without a positive weight or with no words are not sampled. Size ties are broken by a hash
    of ``doc_id`` and ``text``, either of which may be null. Duplicate rows count as separate documents.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    hash_col, position_col, join_key, row_number_col, allocation_col = map(
        unused_name, ("draw", "position", "cell", "turn", "found")
    )
    docs = docs.withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
    docs = docs.withColumn(
        position_col,
        shiftleft(size, CELL_BITS) + shiftrightunsigned(hash_col, 64 - CELL_BITS),
    )
    cells = _compute_cell_allocations(
        docs.select("source", col(position_col).alias("position")),
        weights,
        share,
        max_epochs,
        seed,
    )

    # The window and the join share one shuffle, which is pruned to the columns used downstream.
    joined = (
        docs.withColumn(join_key, concat_ws(":", position_col, "source"))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(join_key).orderBy(hash_col)),
        )
        .join(
            cells.select(
                concat_ws(":", "position", "source").alias(join_key),
                struct("*").alias(allocation_col),
            ),
            join_key,
        )
    )
    cell = col(allocation_col)
    end = cell["start"] + cell["expected"] * col(row_number_col)
    copies = (_units_to_copies(end) - _units_to_copies(end - cell["expected"])).cast(
        "int"
    )
    size_cols = {name: cell[name] for name in ("size", "source_size", "target")}
    mix_plan = joined.withColumns(
        size_cols | {"copies": copies, "taken": cell["size"] * copies}
    )
    return mix_plan.drop(
        hash_col, position_col, join_key, row_number_col, allocation_col
    )


def replicate_rows(mix_plan: DataFrame) -> DataFrame:
    """Explode each row of :func:`plan_mix` into ``copies`` rows, with a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mix_plan.withColumn("copy", explode(copy_indices))


def _compute_cell_allocations(
    positions: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Compute each cell's ``expected`` copies per document and the ``start`` of its first sampling interval."""
    cells = materialise(positions.groupBy("source", "position").count(), "cells")
    cells = cells.withColumn("size", shiftright("position", CELL_BITS))
    sizes = cells.select("source", (col("size") * col("count")).alias("size"))
    sources = (
        sizes.unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            greatest(F.sum("weight"), lit(0)).alias("weight"),
        )
    )
    cells = with_lookup_struct(
        cells,
        col("source"),
        with_source_targets(sources, share, max_epochs),
        col("source"),
        "own",
    )
    expected = (
        zeroifnull(try_divide("own.target", "own.source_size")) * UNITS_PER_COPY
    ).cast("decimal(38, 0)")
    cells = cells.select(
        "*", "own.source_size", "own.target", expected.alias("expected")
    ).drop("own")
    cells = with_suffix_sums(
        cells,
        {"start": col("expected") * col("count")},
        ["source"],
        "position",
        levels=3,
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(UNITS_PER_COPY))
    return cells.withColumn("start", col("start") + offset)


def _units_to_copies(units: Column) -> Column:
    return call_function("div", units, lit(UNITS_PER_COPY))
