"""Compute exact Jaccard similarities for the candidate pairs within one tile of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmark.llm.lsh_forest import LshForest
from shelfmark.llm.texts import factorise, segment_offsets
from shelfmark.operators.arrays import as_matrix, concatenated_ranges, run_starts

# Maximum number of elements in an intermediate array.
MAX_MATRIX_CELLS = 2**21

# Approximate speedup of one matrix multiply-add over counting one pair of texts that share a shingle.
MATMUL_SPEEDUP = 256


class SimilarPairs(NamedTuple):
    """Pairs of row indices within a tile, with their Jaccard similarities."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def verify(
    tile: pa.RecordBatch,
    is_left: np.ndarray,
    is_right: np.ndarray,
    forest: LshForest,
    shifts: np.ndarray,
) -> SimilarPairs:
    """Return the candidate pairs that meet the threshold. The left and right row sets must be disjoint or identical."""
    left, right = np.flatnonzero(is_left), np.flatnonzero(is_right)
    is_candidate = _first_collision_mask(tile, left, right, shifts)
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    if not is_candidate.any():
        return SimilarPairs(left[:0], right[:0], np.zeros(0))
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[left_mask],
        right[right_mask],
        is_candidate[left_mask][:, right_mask],
    )

    (left_shingles, left_texts), (right_shingles, right_texts) = (
        forest.shingles(tile["text"].take(rows)) for rows in (left, right)
    )
    distinct, codes = factorise(np.concatenate([left_shingles, right_shingles]))
    left_codes, right_codes = np.split(codes, [len(left_shingles)])
    left_shingles = _Postings(left_codes, left_texts, len(distinct))
    right_shingles = _Postings(right_codes, right_texts, len(distinct))
    n_shared = _count_shared_shingles(left_shingles, right_shingles)
    similarity = n_shared / (
        left_shingles.sizes[:, None] + right_shingles.sizes - n_shared
    )
    rows, columns = np.nonzero(is_candidate & (similarity >= forest.threshold))
    return SimilarPairs(left[rows], right[columns], similarity[rows, columns])


def _first_collision_mask(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Select the pairs whose first shared node is in this neighbourhood, so that no pair is verified twice."""
    prefixes = as_matrix(tile["labels"])[:, : len(shifts)] >> shifts
    trees = tile["trees"].to_numpy()
    mask = np.zeros((len(left), len(right)), bool)
    chunk_size = max(MAX_MATRIX_CELLS // max(len(right) * len(shifts), 1), 1)
    for start in range(0, len(left), chunk_size):
        rows = left[start : start + chunk_size]
        collisions = prefixes[rows, None] == prefixes[right]
        mask[start : start + chunk_size] = collisions.any(axis=2) & (
            trees[rows, None] >> collisions.argmax(axis=2) & 1
        )
    return mask


class _Postings:
    """An inverted index from shingle ID to the texts that contain it."""

    def __init__(
        self, shingles: np.ndarray, texts: np.ndarray, n_shingles: int
    ) -> None:
        pairs = np.sort(shingles.astype(np.int64) << 32 | texts)
        pairs = pairs[run_starts(pairs)]
        self.texts = pairs & 0xFFFFFFFF
        self.counts = np.bincount(pairs >> 32, minlength=n_shingles)
        self.starts, self.sizes = segment_offsets(self.counts), np.bincount(self.texts)

    def texts_of(self, shingles: np.ndarray) -> np.ndarray:
        return self.texts[
            concatenated_ranges(self.starts[shingles], self.counts[shingles])
        ]

    def matrix(self, shingles: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(shingles), len(self.sizes)), np.float32)
        incidence[
            np.repeat(np.arange(len(shingles)), self.counts[shingles]),
            self.texts_of(shingles),
        ] = 1
        return incidence


def _count_shared_shingles(left: _Postings, right: _Postings) -> np.ndarray:
    """Count shared shingles for every pair of texts: frequent shingles by matrix multiplication, rare ones pairwise."""
    n_left = len(left.sizes)
    n_right = len(right.sizes)
    n_shared = np.zeros((n_left, n_right))
    n_pairs = left.counts * right.counts
    is_frequent = n_pairs * MATMUL_SPEEDUP > n_left * n_right
    frequent = np.flatnonzero(is_frequent)
    rare = np.flatnonzero(~is_frequent & (n_pairs > 0))
    for shingles in np.array_split(
        frequent, len(frequent) * max(n_left, n_right) // MAX_MATRIX_CELLS + 1
    ):
        n_shared += left.matrix(shingles).T @ right.matrix(shingles)
    for shingles in np.split(
        rare, run_starts(np.cumsum(n_pairs[rare]) // MAX_MATRIX_CELLS)
    )[1:]:
        row_shingles = np.repeat(shingles, left.counts[shingles])
        flat_indices = np.repeat(
            left.texts_of(shingles), right.counts[row_shingles]
        ) * n_right + right.texts_of(row_shingles)
        np.add.at(n_shared.reshape(-1), flat_indices, 1.0)
    return n_shared
