"""Executor-side counting and scoring of byte n-grams for :mod:`shelfmark.llm.kneser_ney`."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from shelfmark.llm.texts import (
    byte_lengths,
    factorise,
    segment_offsets,
    splitmix64,
    segment_sums,
    iter_slices,
    struct_array,
)
from shelfmark.operators.arrays import run_starts

# Start-of-text and end-of-text markers. These bytes never occur in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"
UNIFORM_BYTE_PROBABILITY = 1 / 256

# A task merges its buffered counts when they exceed this size, and flushes them if over half this many remain.
COUNTS_PER_TASK = 2**21

SCORE_TYPE = "cost double, rest array<long>"

# Maps an array of texts to a boolean selection mask.
TextSelector = Callable[[pa.Array], np.ndarray]


class HashArrays(NamedTuple):
    """Lookup table of discounted probabilities (``share``) and backoff weights, sorted by n-gram or context hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Table) -> "HashArrays":
        language, n, gram = (
            ngrams[name].to_numpy().astype(np.uint64)
            for name in ("language", "n", "gram")
        )
        sentinel = np.array([np.iinfo(np.uint64).max])
        hashes, first_indices = np.unique(
            np.concatenate([*cls.hash(language, n, gram), sentinel]), return_index=True
        )
        return cls(
            hashes,
            np.concatenate([ngrams["share"], ngrams["backoff"], [0]], dtype=np.float32)[
                first_indices
            ],
        )

    @staticmethod
    def hash(
        language: np.ndarray, n: np.ndarray | int, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hashes and the corresponding context hashes."""
        return splitmix64(ngrams ^ splitmix64(language + n)), splitmix64(
            ngrams >> 8 ^ splitmix64(language - n)
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        sort_order = hashes.argsort()
        indices = np.empty_like(sort_order)
        indices[sort_order] = self.hashes.searchsorted(hashes[sort_order])
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)

    def probabilities(
        self, language: np.ndarray, n: int, ngrams: np.ndarray
    ) -> np.ndarray:
        suffixes, inverse = factorise(ngrams & (256 ** (n - 1) - 1))
        lower_order_probs = (
            self.probabilities(language, n - 1, suffixes)[inverse]
            if n > 1
            else np.float64(UNIFORM_BYTE_PROBABILITY)
        )
        ngram_hashes, context_hashes = self.hash(language, n, ngrams)
        return (
            self.get(ngram_hashes, 0) + self.get(context_hashes, 1) * lower_order_probs
        )


def _extract_longest_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram ending at each byte and end marker, and the number of n-grams per text."""
    separator = END + BEGIN * (order - 1)
    padded = (
        BEGIN * 7
        + separator.join(texts.fill_null("").cast(pa.large_binary()).to_pylist())
        + END
    )
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    is_predicted = np.frombuffer(padded, np.uint8, offset=7) != BEGIN[0]
    return (windows & (256**order - 1))[is_predicted], byte_lengths(texts) + 1


def _group_by_language(
    texts: pa.Array, languages: pa.Array
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    for language in languages.unique().to_pylist():
        row_indices = np.flatnonzero(languages.to_numpy() == language)
        yield language, row_indices, texts.take(row_indices)


def count_batches(
    batches: Iterable[pa.RecordBatch], order: int, select: TextSelector | None
) -> Iterator[pa.RecordBatch]:
    buffers: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def count_buffered() -> int:
        return sum(len(ngrams) for chunks in buffers.values() for ngrams, _ in chunks)

    def merge_counts() -> None:
        for chunks in buffers.values():
            ngrams, counts = map(np.concatenate, zip(*chunks))
            sort_order = ngrams.argsort(kind="stable")
            starts = run_starts(ngrams[sort_order])
            chunks[:] = [
                (
                    ngrams[sort_order[starts]],
                    np.add.reduceat(counts[sort_order], starts),
                )
            ]

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, [(ngrams, counts)] = buffers.popitem()
            columns = [np.full(len(counts), language), ngrams.view(np.int64), counts]
            yield pa.record_batch(columns, names=["language", "gram", "seen"])

    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            selected = (
                batch[row_slice].filter(select(batch["text"][row_slice]))
                if select
                else batch[row_slice]
            )
            for language, _, texts in _group_by_language(*selected.columns):
                buffers[language].append(
                    np.unique(
                        _extract_longest_ngrams(texts, order)[0], return_counts=True
                    )
                )
            if count_buffered() > COUNTS_PER_TASK:
                merge_counts()
                if count_buffered() > COUNTS_PER_TASK // 2:
                    yield from flush()
    merge_counts()
    yield from flush()


def score_texts(
    shared: Broadcast, order: int, is_whole: bool, texts: pa.Array, languages: pa.Array
) -> pa.StructArray:
    """Return each text's negative log-probability as ``cost``. N-grams a partial model lacks go in ``rest`` instead.

    An n-gram is never more frequent than its suffix, so a partial model that contains an n-gram also contains every
    lower-order n-gram it backs off to.
    """
    model = HashArrays(*shared.value)
    index_chunks = []
    scores = []
    for language_id, row_indices, language_texts in _group_by_language(
        texts, languages
    ):
        language = np.array([language_id]).view(np.uint64)
        ngrams, ngrams_per_text = _extract_longest_ngrams(language_texts, order)
        unique_ngrams, inverse = factorise(ngrams)
        costs = -np.log(model.probabilities(language, order, unique_ngrams))
        unscored_indices = inverse[:0]
        if not is_whole:
            is_unknown = (
                model.get(model.hash(language, order, unique_ngrams)[0], -1) < 0
            )
            costs[is_unknown], unscored_indices = 0, np.flatnonzero(is_unknown[inverse])
        unscored_ngrams = pa.ListArray.from_arrays(
            unscored_indices.searchsorted(segment_offsets(ngrams_per_text)),
            ngrams[unscored_indices].view(np.int64),
        )
        index_chunks.append(row_indices)
        scores.append(
            struct_array(
                cost=segment_sums(costs[inverse], ngrams_per_text), rest=unscored_ngrams
            )
        )
    return pa.concat_arrays(scores).take(np.concatenate(index_chunks).argsort())
