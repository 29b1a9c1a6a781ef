"""Count each product's close neighbours per leaf, without materialising the pairs.

The number of close pairs in a group of near-identical products grows quadratically with its size. Two optimisations
avoid emitting a row per pair: exact duplicates are collapsed into one catalogue row with a count, and all other
products are counted within tiles. Per-tile counts can only be summed if no product pair occurs in more than one tile,
so the few pairs that might are emitted with their product keys (``by_name``) and deduplicated afterwards.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_COLUMN, min_passing_score
from shelfmark.limits import TILE_ROWS
from shelfmark.operators.arrays import run_starts
from shelfmark.operators.grouping import lookup_join, merge_rows
from shelfmark.operators.match import TopKSelector
from shelfmark.operators.scoring import Reduction, Slab, score_blocks
from shelfmark.operators.tiling import Tiling, drop_repeats
from shelfmark.operators.vector_sources import VectorSource
from shelfmark.sources.scratch import materialise

# How a product's rows are distributed. A pair can occur twice only if its spread values sum to at least MANY_PARTS.
ONE_BLOCK, MANY_BLOCKS, MANY_PARTS = 0, 1, 2
PARTS_PER_TILE = 16

COUNT_FIELDS = f"{SCORE_COLUMN} double, n_close long, by_name boolean"


def leaf_support(
    queries: DataFrame,
    labelled: DataFrame,
    source: VectorSource,
    threshold: float,
    best_leaves: int,
) -> DataFrame:
    """Compute ``best_score`` and ``n_close`` per query product and ``leaf_matched``.

    ``n_close`` counts the products that score at least ``threshold``. The result includes every leaf with a close
    product, and at least each product's ``best_leaves`` top-scoring leaves.
    """
    inputs = [
        _add_spread_columns(queries.select("scan_cd", "block", source.column), source),
        _collapse_duplicate_vectors(
            _add_spread_columns(
                labelled.select("scan_cd", "leaf", "block", source.column), source
            ),
            source,
        ),
    ]
    queries, catalogue = run_in_parallel(
        labelled.sparkSession, [partial(materialise, df, "spread") for df in inputs]
    )
    floor = min_passing_score(threshold)
    selector = TopKSelector(best_leaves, ["leaf"])
    reduce_slab = partial(_count_close_and_pick_best, floor=floor, best=selector)
    reduction = Reduction(
        reduce_slab,
        COUNT_FIELDS,
        cutoff=lambda slab: np.minimum(selector.cutoff(slab), floor),
    )
    return _aggregate_tile_counts(queries, catalogue, source, reduction, ["scan_cd"])


def mutual_leaf_support(
    labelled: DataFrame, source: VectorSource, threshold: float
) -> DataFrame:
    """Like :func:`leaf_support` for each labelled ``scan_cd, leaf``, counting only the other labelled products."""
    queries = materialise(
        _add_spread_columns(
            labelled.select("scan_cd", "leaf", "block", source.column), source
        ),
        "spread",
    )
    catalogue = materialise(_collapse_duplicate_vectors(queries, source), "twins")
    # Identify self-matches: a query row has the same origin as the catalogue row that contains its product.
    origin = when(
        col("has_one_row"), xxhash64("leaf", source.signature(queries))
    ).otherwise(xxhash64("scan_cd"))
    queries, catalogue = (
        df.withColumn("origin", origin) for df in (queries, catalogue)
    )
    floor = min_passing_score(threshold)
    reduction = Reduction(
        partial(_count_close_matches, floor=floor, skip_self=True),
        COUNT_FIELDS,
        cutoff=lambda _: floor,
    )
    return _aggregate_tile_counts(
        queries, catalogue, source, reduction, ["scan_cd", "leaf"]
    )


def _aggregate_tile_counts(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    reduction: Reduction,
    group_keys: list[str],
) -> DataFrame:
    tiling = Tiling(
        thin_queries=drop_repeats, kept_together=("leaf", "scan_cd", "part")
    )
    counts = score_blocks(
        queries.withColumn("n_products", lit(1)), catalogue, source, reduction, tiling
    )
    dedup_key = when(col("by_name"), col("scan_cd_matched"))
    n_close = when(bool_or("by_name"), F.max("n_close")).otherwise(F.sum("n_close"))
    return (
        counts.groupBy(*group_keys, "leaf_matched", dedup_key)
        .agg(F.max(SCORE_COLUMN).alias(SCORE_COLUMN), n_close.alias("n_close"))
        .groupBy(*group_keys, "leaf_matched")
        .agg(F.max(SCORE_COLUMN).alias("best_score"), F.sum("n_close").alias("n_close"))
    )


def _add_spread_columns(df: DataFrame, source: VectorSource) -> DataFrame:
    """Add each product's ``spread``, a ``has_one_row`` flag, and a ``part`` hash bucket to split oversized products."""
    rows_per_part = max(TILE_ROWS.of(df.sparkSession) // PARTS_PER_TILE, 1)
    block_hash = xxhash64("block")
    multi_row_products = (
        df.groupBy("scan_cd")
        .agg(
            count("*").alias("n_rows"),
            (F.min(block_hash) != F.max(block_hash)).alias("changes_block"),
        )
        .filter("n_rows > 1")
    )
    n_parts = ceil(coalesce("n_rows", lit(1)) / rows_per_part)
    spread = (
        when(n_parts > 1, MANY_PARTS)
        .when(col("changes_block"), MANY_BLOCKS)
        .otherwise(ONE_BLOCK)
    )
    return lookup_join(df, multi_row_products, ["scan_cd"], "left").select(
        *df.columns,
        spread.alias("spread"),
        col("n_rows").isNull().alias("has_one_row"),
        pmod(xxhash64(source.column), n_parts).alias("part"),
    )


def _collapse_duplicate_vectors(
    catalogue: DataFrame, source: VectorSource
) -> DataFrame:
    """Collapse single-row products with the same leaf, block and vector into one row with an ``n_products`` count."""
    keys = {
        "_signature": source.signature(catalogue),
        "_own_key": when(~col("has_one_row"), col("scan_cd")),
    }
    keyed_df = catalogue.withColumns(keys).withColumn(
        "n_products", col("has_one_row").cast("int")
    )
    merged_df = merge_rows(
        keyed_df, ["_signature", "block", "leaf", "_own_key"], "n_products"
    )
    return merged_df.withColumn("n_products", greatest("n_products", lit(1))).drop(
        *keys
    )


def _count_close_matches(
    slab: Slab, floor: float, skip_self: bool = False
) -> tuple[np.ndarray, ...]:
    """Count close products per query product and leaf. Pairs that need deduplication are returned individually."""
    query_products, catalogue_products = slab.codes("leaf", "scan_cd")
    _merge_product_scores(slab.scores, query_products)
    rows, columns, scores = slab.cells_above(floor)
    pair_starts = run_starts(rows, catalogue_products[columns])
    rows = rows[pair_starts]
    columns = columns[pair_starts]
    scores = np.maximum.reduceat(scores, pair_starts)

    counts = slab.values("n_products")[1][columns]
    if skip_self:
        query_origins, catalogue_origins = slab.values("origin")
        counts = counts - (query_origins[rows] == catalogue_origins[columns])
    query_spreads, catalogue_spreads = slab.values("spread")
    needs_dedup = query_spreads[rows] + catalogue_spreads[columns] >= MANY_PARTS
    dedup_indices, additive_indices = (
        np.flatnonzero((counts > 0) & mask) for mask in (needs_dedup, ~needs_dedup)
    )

    leaf_starts = run_starts(
        rows[additive_indices], slab.codes("leaf")[1][columns[additive_indices]]
    )
    output_indices = np.concatenate([additive_indices[leaf_starts], dedup_indices])
    return (
        rows[output_indices],
        columns[output_indices],
        np.concatenate(
            [
                np.maximum.reduceat(scores[additive_indices], leaf_starts),
                scores[dedup_indices],
            ]
        ),
        np.concatenate(
            [
                np.add.reduceat(counts[additive_indices], leaf_starts),
                counts[dedup_indices],
            ]
        ),
        needs_dedup[output_indices],
    )


def _count_close_and_pick_best(
    slab: Slab, floor: float, best: TopKSelector
) -> tuple[np.ndarray, ...]:
    close_matches = _count_close_matches(slab, floor)
    rows, columns, scores = best.pick(slab)
    top_matches = (
        rows,
        columns,
        scores,
        np.zeros_like(rows),
        np.zeros(len(rows), dtype=bool),
    )
    return tuple(np.concatenate(chunks) for chunks in zip(close_matches, top_matches))


def _merge_product_scores(scores: np.ndarray, product_codes: np.ndarray) -> None:
    """Write each product's column-wise maximum scores to its first row and set its other rows to ``-inf``, in place."""
    starts = run_starts(product_codes)
    duplicate_rows = np.flatnonzero(product_codes[1:] == product_codes[:-1]) + 1
    for row, first_row in zip(
        duplicate_rows, starts[np.searchsorted(starts, duplicate_rows) - 1]
    ):
        np.maximum(scores[first_row], scores[row], out=scores[first_row])
        scores[row] = -np.inf
