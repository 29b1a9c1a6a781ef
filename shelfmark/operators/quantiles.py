"""Approximate quantiles of all within-block pair scores, without materialising a row per pair."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from shelfmark.functions.scores import SCORE_COLUMN, grade, score_bucket
from shelfmark.operators.arrays import run_starts
from shelfmark.operators.grouping import merge_rows, with_running_total
from shelfmark.operators.scoring import Reduction, Slab, score_blocks
from shelfmark.operators.tiling import Tiling
from shelfmark.operators.vector_sources import VectorSource


def pair_score_quantiles(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    by: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.004,
) -> DataFrame:
    """Compute the exact ``n_pairs`` and the named score ``quantiles``, grouped by the catalogue column ``by``.

    Each submatrix of scores is summarised by a few hundred evenly spaced order statistics, weighted by the number of
    pairs they represent. The relative rank error is at most ``rank_error`` per submatrix, and therefore also overall.
    """

    def count_duplicates(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
        return merge_rows(
            df, [*dedup_keys, by] if by in df.columns else dedup_keys, "n_rows"
        )

    initial_count = lit(1).alias("n_rows")
    summarise_slab = partial(_order_statistics, by=by, rank_error=rank_error)
    order_stats = score_blocks(
        queries.select("block", source.column, initial_count),
        catalogue.select("block", source.column, initial_count, by),
        source,
        Reduction(
            summarise_slab,
            yields=f"{SCORE_COLUMN} double, n_cells long",
            order=[by, "n_rows"],
        ),
        Tiling(count_duplicates, count_duplicates),
    )
    histogram = order_stats.groupBy(
        col(f"{by}_matched").alias(by), grade().alias("grade")
    ).agg(
        F.min(SCORE_COLUMN).alias(SCORE_COLUMN),
        expr("sum(n_cells * n_rows * n_rows_matched)").alias("weight"),
    )
    ranked = with_running_total(histogram, "weight", [by], score_bucket(), ["grade"])
    cdf = (col("preceding") + col("weight")) / col("total")
    return ranked.groupBy(by).agg(
        F.sum("weight").alias("n_pairs"),
        *(
            F.min(when(cdf >= prob, col(SCORE_COLUMN))).alias(name)
            for name, prob in quantiles.items()
        ),
    )


def _order_statistics(slab: Slab, by: str, rank_error: float) -> tuple[np.ndarray, ...]:
    """Compute weighted order statistics for each submatrix whose cells share a ``by`` value and pair count."""
    row_spans, column_spans = (
        pairwise([*run_starts(codes), len(codes)]) for codes in slab.codes(by, "n_rows")
    )
    summaries = []
    for (top, bottom), (left, right) in product(row_spans, column_spans):
        scores = np.sort(slab.scores[top:bottom, left:right], axis=None)
        step = 2 * int(rank_error * len(scores)) + 1
        starts = np.arange(0, len(scores), step)
        sizes = np.minimum(len(scores) - starts, step)
        summaries.append(
            (
                np.full_like(starts, top),
                np.full_like(starts, left),
                scores[starts + sizes // 2],
                sizes,
            )
        )
    return tuple(np.concatenate(chunks) for chunks in zip(*summaries))
