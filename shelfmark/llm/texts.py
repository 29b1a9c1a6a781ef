"""Executor-side helpers for processing texts as flat NumPy arrays, in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from shelfmark.operators.arrays import concatenated_ranges, list_lengths, run_starts

# Vectorised operations use tens of bytes of memory per byte of text, so Arrow batches are sliced to about this size.
SLICE_BYTES = 2**20

# Per-row overhead added to the size of each text. This also caps the row count of a slice of very short texts.
ROW_BYTES = 256


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given lengths. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    sums[lengths > 0] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
    )
    return sums


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of texts or lists at row boundaries into slices of about :data:`SLICE_BYTES` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = list_lengths(values) if is_list else byte_lengths(values)
    starts = run_starts(segment_offsets(sizes + ROW_BYTES)[:-1] // SLICE_BYTES)
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def apply_in_slices(
    function: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF, slicing batches by :func:`iter_slices` on the first column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield function(*batch[row_slice].flatten())

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        struct(*columns)
    )


class TextMetrics(NamedTuple):
    """A function that computes a struct of metrics for each text in an array, with its DDL schema in ``fields``."""

    function: Callable[[pa.Array], pa.StructArray]
    fields: str

    def of(self, text: Column | str) -> Column:
        return apply_in_slices(self.function, self.fields, text)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def flatten_to_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated UTF-8 bytes of all texts."""
    return np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).drop_null().to_pylist()), np.uint8
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, texts), np.int64, len(texts)
    )


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash of each word and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = byte_lengths(words) > 0
    encoded = words.dictionary_encode()
    hashes = hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return hashes[encoded.indices.to_numpy()[is_word]], segment_sums(
        is_word, list_lengths(word_lists)
    )


def shingle_hashes(
    hashed_words: np.ndarray, n_words: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and start index of each shingle of ``shingle_size`` words. Shingles never span texts."""
    starts = concatenated_ranges(
        segment_offsets(n_words)[:-1], np.maximum(n_words - shingle_size + 1, 0)
    )
    hashes = np.zeros(max(len(hashed_words) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + hashed_words[offset : offset + len(hashes)]
        )
    return splitmix64(hashes[starts]), starts
