"""Batched NumPy implementations of the three encoders that pool word vectors into a text vector.

An encoder maps a ``(texts, words, dimensions)`` array to ``(texts, dimensions)``. Texts are batched by sequence
length, so no padding, masking or truncation is needed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmark.operators.arrays import as_matrix, list_lengths

Encoder = Callable[[np.ndarray], np.ndarray]

# Batch sizes that limit a task's memory usage, even for long texts.
WORDS_PER_BATCH = 1024
ATTENTION_ROWS = 256


def equal_length_batches(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch non-empty texts by length, yielding their indices and their words' positions in the flat word list."""
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        text_indices = np.flatnonzero(lengths == length)
        batch_size = max(WORDS_PER_BATCH // length, 1)
        for offset in range(0, len(text_indices), batch_size):
            batch = text_indices[offset : offset + batch_size]
            yield batch, starts[batch, None] + np.arange(length)


class WordSequences(NamedTuple):
    """Texts as embedding sequences: ``words`` holds flattened row indices into ``table``, split by text ``lengths``."""

    table: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, sequences: pa.ListArray) -> "WordSequences":
        table = as_matrix(sequences.flatten())
        return cls(table, np.arange(len(table)), list_lengths(sequences))

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and float64 encoder input for each batch of equal-length texts."""
        for text_indices, positions in equal_length_batches(self.lengths):
            yield text_indices, self.table[self.words[positions]].astype(np.float64)

    def encode(self, encoder: Encoder) -> np.ndarray:
        """Return one pooled vector per text. Empty texts produce zero vectors."""
        pooled = np.zeros((len(self.lengths), self.table.shape[1]))
        for text_indices, words in self.batches():
            pooled[text_indices] = encoder(words)
        return pooled


def normalise_rows(matrix: np.ndarray, p: int = 2) -> np.ndarray:
    """Divide each row by its p-norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, ord=p, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def average(words: np.ndarray) -> np.ndarray:
    return words.mean(axis=1)


def recurrent_states(words: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute the hidden states ``state[t] = tanh(word[t] + transition @ state[t - 1])`` from a zero initial state."""
    states = np.empty_like(words)
    states[:, 0] = np.tanh(words[:, 0])
    for t in range(1, words.shape[1]):
        states[:, t] = np.tanh(words[:, t] + states[:, t - 1] @ transition.T)
    return states


def recurrent(
    words: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> np.ndarray:
    """Run a bidirectional RNN and sum the mean-pooled forward and backward hidden states."""
    return recurrent_states(words, forward).mean(axis=1) + recurrent_states(
        words[:, ::-1], backward
    ).mean(axis=1)


def attention(
    words: np.ndarray, query: np.ndarray, key: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Mean-pool the output of one self-attention layer with a residual connection.

    The mean only needs each word's total attention weight, so the ``value`` projection is applied once per text.
    """
    _, length, dimensions = words.shape
    projected_queries = (
        words.reshape(-1, dimensions) @ (query.T @ key / np.sqrt(dimensions))
    ).reshape(words.shape)
    total_weights = np.zeros(words.shape[:2])
    for offset in range(0, length, ATTENTION_ROWS):
        logits = projected_queries[
            :, offset : offset + ATTENTION_ROWS
        ] @ words.transpose(0, 2, 1)
        weights = np.exp(logits - logits.max(axis=2, keepdims=True))
        total_weights += (weights / weights.sum(axis=2, keepdims=True)).sum(axis=1)
    return (
        words.mean(axis=1)
        + np.einsum("tw,twd->td", total_weights / length, words) @ value.T
    )


# Maps each embedding type to its encoder and the `encoder_weights` rows that the encoder requires.
ENCODERS = {
    "word": (average, ()),
    "elmo": (recurrent, ("forward", "backward")),
    "bert": (attention, ("query", "key", "value")),
}
