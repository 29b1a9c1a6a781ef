"""Exact similarity search within blocks: all pairs, best match, or k nearest neighbours.

Every function expects the query and catalogue DataFrames to contain only the block key, the text or vector, and the
columns to pass through. Catalogue columns have the suffix ``_matched`` in the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from shelfmark.functions.scores import SCORE_SCALE, grade, min_passing_score
from shelfmark.operators.arrays import run_starts
from shelfmark.operators.grouping import first_per, top_k_per_group
from shelfmark.operators.scoring import (
    MATCHED_SUFFIX,
    Reduction,
    Slab,
    matched,
    score_blocks,
)
from shelfmark.operators.tiling import Tiling, drop_repeats
from shelfmark.operators.vector_sources import VectorSource

BLOCK_KEYS = ("block",)
PRODUCT_KEY = ("scan_cd",)


def scored_pairs(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    *,
    min_score: float | None = None,
    on: Sequence[str] = BLOCK_KEYS,
    keep: Sequence[str] = (),
    keep_duplicates: bool = True,
) -> DataFrame:
    """Return one row per query-catalogue pair in the same block that scores at least ``min_score``.

    Duplicate rows produce duplicate pairs. Pass ``keep_duplicates=False`` if they will be dropped downstream anyway.
    """
    floor = min_passing_score(min_score)
    reduction = Reduction(
        partial(Slab.cells_above, floor=floor),
        cutoff=None if min_score is None else lambda _: floor,
    )
    deduplicate = None if keep_duplicates else drop_repeats
    tiling = Tiling(
        deduplicate, deduplicate, shortest_side=1 / 16 if min_score is None else 1 / 4
    )
    return score_blocks(queries, catalogue, source, reduction, tiling, on, keep)


def best_matches(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    *,
    per: Sequence[str] = PRODUCT_KEY,
    ties: Sequence[str] | None = None,
    min_score: float | None = None,
    unlike: str | None = None,
    on: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Group queries by ``per`` and return each group's top-scoring pair, if it scores at least ``min_score``.

    ``ties`` lists the result columns used as tie-breakers, in ascending order. It defaults to the catalogue columns
    followed by the query columns, in the order they were selected. Pairs with the same value in the ``unlike`` column
    are excluded, which allows matching a table against itself.
    """
    ties = ties or _default_tie_breakers(queries, catalogue, source, on)
    reduction, tiling = _build_top_k_strategy(1, (), ties, min_score, unlike)
    candidates = score_blocks(
        queries, catalogue, source, reduction, tiling, on, keep=[*per, *ties]
    )
    return first_per(candidates, per, [grade().desc(), *ties])


def find_nearest_neighbours(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    k: int,
    *,
    distinct: Sequence[str] = PRODUCT_KEY,
    per: Sequence[str] = PRODUCT_KEY,
    min_score: float | None = None,
    unlike: str | None = None,
    on: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Like :func:`best_matches`, but return the top ``k`` pairs, with their rank in ``match_rank``.

    Neighbours are deduplicated on the catalogue's ``distinct`` columns, keeping the top-scoring pair. Ties are broken
    first by the ``distinct`` values, in ascending order.
    """
    neighbour_keys = matched(*distinct)
    ties = list(
        dict.fromkeys(
            neighbour_keys + _default_tie_breakers(queries, catalogue, source, on)
        )
    )
    order = [grade().desc(), *ties]
    reduction, tiling = _build_top_k_strategy(k, distinct, ties, min_score, unlike)
    candidates = score_blocks(
        queries, catalogue, source, reduction, tiling, on, keep=per
    )
    return top_k_per_group(
        first_per(candidates, [*per, *neighbour_keys], order),
        per,
        order,
        k,
        "match_rank",
    )


@dataclass(frozen=True)
class TopKSelector:
    """Selects each query's top ``k`` cells above ``floor``, at most one per run of equal ``distinct`` values."""

    k: int
    distinct: Sequence[str]
    floor: float = -np.inf
    unlike: str | None = None

    def pick(self, slab: Slab) -> tuple[np.ndarray, ...]:
        """Select the top cells. The catalogue is sorted by the tie-breakers, so equal grades rank by column index."""
        scores = self._allowed_scores(slab)
        width = scores.shape[1]
        # Encode grade and column in one sort key per cell, from which the column index can be recovered.
        sort_keys = np.rint(scores * SCORE_SCALE) * width - np.arange(width)
        top_keys = self._best_of_parts(sort_keys, self._runs(slab))
        rows, positions = np.nonzero(top_keys > -np.inf)
        columns = -top_keys[rows, positions].astype(np.int64) % width
        top_scores = scores[rows, columns]
        above_floor = top_scores > self.floor
        return rows[above_floor], columns[above_floor], top_scores[above_floor]

    def cutoff(self, slab: Slab) -> np.ndarray:
        """Return a lower bound per row: if ``k`` disjoint segments each reach a score, so do the top ``k`` runs."""
        group_starts = self._runs(slab)
        segment_starts = group_starts[:: max(len(group_starts) // (4 * self.k), 1)]
        top_scores = self._best_of_parts(self._allowed_scores(slab), segment_starts)
        return np.maximum(top_scores.min(axis=1, keepdims=True), self.floor)

    def _allowed_scores(self, slab: Slab) -> np.ndarray:
        if self.unlike:
            query_codes, catalogue_codes = slab.codes(self.unlike)
            slab.scores[query_codes[:, None] == catalogue_codes] = -np.inf
        return slab.scores

    def _runs(self, slab: Slab) -> Sequence[int]:
        return run_starts(slab.codes(*self.distinct)[1]) if self.k > 1 else [0]

    def _best_of_parts(self, values: np.ndarray, starts: Sequence[int]) -> np.ndarray:
        """Split each row into segments at ``starts`` and return the ``k`` largest segment maxima, unsorted."""
        maxima = np.maximum.reduceat(values, starts, axis=1)
        return (
            maxima
            if len(starts) <= self.k
            else np.partition(maxima, -self.k, axis=1)[:, -self.k :]
        )


def _default_tie_breakers(
    queries: DataFrame, catalogue: DataFrame, source: VectorSource, on: Sequence[str]
) -> list[str]:
    query_columns = [
        column for column in queries.columns if column not in (*on, source.column)
    ]
    catalogue_columns = [
        column
        for column in catalogue.columns
        if column not in (*on, source.catalogue_column)
    ]
    return matched(*catalogue_columns) + query_columns


def _build_top_k_strategy(
    k: int,
    distinct: Sequence[str],
    ties: Sequence[str],
    min_score: float | None,
    unlike: str | None,
) -> tuple[Reduction, Tiling]:
    order = [
        column.removesuffix(MATCHED_SUFFIX)
        for column in ties
        if column.endswith(MATCHED_SUFFIX)
    ]

    def prune_catalogue(catalogue: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
        """Prune catalogue rows that score identically, as only the first ``k`` by the tie-breakers can be selected.

        Excluding one value of ``unlike`` removes at most ``k`` of them, so keeping ``2 * k`` is enough for any query.
        """
        group_keys = [*dedup_keys, unlike] if unlike else dedup_keys
        pruned = first_per(catalogue, [*group_keys, *distinct], order)
        if distinct:
            pruned = top_k_per_group(pruned, group_keys, order, k)
        return top_k_per_group(pruned, dedup_keys, order, 2 * k) if unlike else pruned

    selector = TopKSelector(k, distinct, min_passing_score(min_score), unlike)
    return Reduction(selector.pick, order=order, cutoff=selector.cutoff), Tiling(
        drop_repeats, prune_catalogue
    )
