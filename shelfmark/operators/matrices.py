"""Dense and sparse vector batches for computing dot products inside a task."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfmark.operators.arrays import (
    as_matrix,
    concatenated_ranges,
    list_lengths,
    factorise_rows,
)

# Maps row indices to a matrix of dot products with a fixed set of rows. The next call may overwrite the matrix.
Scorer = Callable[[np.ndarray], np.ndarray]


class DenseVectors:
    """Dense vectors stored as one matrix row per batch row. ``present`` flags the rows that have a vector."""

    def __init__(self, matrix: np.ndarray, present: np.ndarray) -> None:
        self.matrix = matrix
        self.present = present

    @classmethod
    def from_arrow(cls, features: pa.ListArray) -> "DenseVectors":
        return cls(
            as_matrix(features).astype(np.float64, copy=False),
            list_lengths(features) > 0,
        )

    @cached_property
    def rough(self) -> "DenseVectors":
        """A single-precision copy, which is twice as fast to multiply."""
        return DenseVectors(self.matrix.astype(np.float32), self.present)

    @cached_property
    def rough_error(self) -> float:
        """An upper bound on the rounding error of a dot product of :attr:`rough` vectors."""
        max_squared_norm = np.einsum("ij,ij->i", self.matrix, self.matrix).max(
            initial=0
        )
        return float(
            (self.matrix.shape[1] + 2) * np.finfo(np.float32).eps * max_squared_norm
        )

    def scorer(self, catalogue_rows: np.ndarray) -> Scorer:
        """Build a scorer that reuses its output buffer, since mapping new memory takes as long as filling it."""
        catalogue = self.matrix[catalogue_rows].T
        buffer = np.empty((0, len(catalogue_rows)))

        def compute_scores(query_rows: np.ndarray) -> np.ndarray:
            nonlocal buffer
            if len(buffer) < len(query_rows):
                buffer = np.empty(
                    (len(query_rows), len(catalogue_rows)), self.matrix.dtype
                )
            return np.matmul(
                self.matrix[query_rows], catalogue, out=buffer[: len(query_rows)]
            )

        return compute_scores


class SparseVectors:
    """Sparse vectors stored as flat ``terms`` and ``weights`` arrays. Duplicate terms within a row are summed."""

    def __init__(
        self, terms: pa.Array, weights: np.ndarray, lengths: np.ndarray
    ) -> None:
        codes = factorise_rows([terms])
        n_terms = codes.max(initial=0) + 1
        entries, inverse = np.unique(
            np.repeat(np.arange(len(lengths)), lengths) * n_terms + codes,
            return_inverse=True,
        )
        self.rows, self.terms = np.divmod(entries, n_terms)
        self.weights = np.bincount(inverse, weights).astype(np.float64)
        self.lengths = np.bincount(self.rows, minlength=len(lengths))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.present = self.lengths > 0

    @classmethod
    def from_arrow(cls, entries: pa.ListArray) -> "SparseVectors":
        """Build sparse vectors from lists of ``(term, weight)`` structs."""
        terms, weights = entries.flatten().flatten()
        return cls(terms, weights.to_numpy(), list_lengths(entries))

    def scale_to_unit_length(self) -> "SparseVectors":
        self.weights /= np.sqrt(np.bincount(self.rows, self.weights**2))[self.rows]
        return self

    def scorer(self, catalogue_rows: np.ndarray) -> Scorer:
        """Build a scorer with an inverted index, so a query only visits catalogue rows that share a term with it."""
        entries = self._entries(catalogue_rows)
        term_order = np.argsort(entries[1], kind="stable")
        columns, terms, weights = (array[term_order] for array in entries)
        width = len(catalogue_rows)

        def compute_scores(query_rows: np.ndarray) -> np.ndarray:
            rows, query_terms, query_weights = self._entries(query_rows)
            hit_starts = np.searchsorted(terms, query_terms, side="left")
            n_hits = np.searchsorted(terms, query_terms, side="right") - hit_starts
            hits = concatenated_ranges(hit_starts, n_hits)
            flat_indices = np.repeat(rows * width, n_hits) + columns[hits]
            sums = np.bincount(
                flat_indices,
                np.repeat(query_weights, n_hits) * weights[hits],
                len(query_rows) * width,
            )
            return sums.astype(np.float64, copy=False).reshape(-1, width)

        return compute_scores

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = concatenated_ranges(self.starts[rows], self.lengths[rows])
        return (
            np.repeat(np.arange(len(rows)), self.lengths[rows]),
            self.terms[positions],
            self.weights[positions],
        )
