"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list; 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One matrix row per list. Null and short lists are padded with zeros, which changes no dot product."""
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    width = lengths.max(initial=0)
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), dtype=values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """One list per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def factorise_rows(columns: Iterable[pa.Array]) -> np.ndarray:
    """One integer per row, equal for two rows exactly if they agree in all columns. Nulls agree with each other."""
    codes = 0
    for column in columns:
        encoded = column.dictionary_encode(null_encoding="encode")
        combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy().astype(
            np.int64
        )
        codes = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return codes


class BatchColumns:
    """The columns of an Arrow batch as NumPy arrays, each converted when it is first asked for."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._rows = rows
        self._codes: dict[tuple[str, ...], np.ndarray] = {}
        self._values: dict[str, np.ndarray] = {}

    def codes(self, *columns: str) -> np.ndarray:
        if columns not in self._codes:
            self._codes[columns] = factorise_rows(
                self._rows[column] for column in columns
            )
        return self._codes[columns]

    def values(self, column: str) -> np.ndarray:
        if column not in self._values:
            self._values[column] = self._rows[column].to_numpy(zero_copy_only=False)
        return self._values[column]


def run_starts(*arrays: np.ndarray) -> np.ndarray:
    """The positions at which a run begins, within which each of the equally long ``arrays`` keeps its value."""
    begins = np.arange(len(arrays[0])) == 0
    for values in arrays:
        begins[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
