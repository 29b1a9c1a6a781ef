"""Sparse multinomial logistic regression by follow-the-regularised-leader (McMahan et al., 2013), with calibration."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfmark.llm.texts import segment_offsets


class SparseRows(NamedTuple):
    """Row-major sparse matrix: non-zero feature indices, their values, and the number of entries per row."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def each(self) -> zip:
        offsets = segment_offsets(self.lengths)[1:-1]
        return zip(np.split(self.features, offsets), np.split(self.values, offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [
                values @ weights.take(features, axis=0)
                for features, values in self.each()
            ],
            np.float64,
        )


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL with per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and elastic-net penalties ``l1`` and ``l2``.

    The optimiser state is an array of shape (features, 2, classes) holding the adjusted gradient sums ``z`` and the
    squared gradient sums ``n``. A weight stays exactly zero until ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state[:, 0], state[:, 1]
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, one training example at a time."""
        for (features, values), label in zip(rows.each(), labels):
            active_state = state.take(features, axis=0)
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n = active_state[:, 1] + gradient**2
            active_state[:, 0] += (
                gradient
                - (np.sqrt(n) - np.sqrt(active_state[:, 1])) / self.alpha * weights
            )
            active_state[:, 1] = n
            state[features] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature for held-out ``logits`` that maximises the likelihood of ``labels``, or 1 if empty.

    As in Platt scaling, the labels are smoothed with a pseudo-count of one error. Otherwise a model that classifies
    every held-out row correctly would be calibrated to unbounded confidence.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    target = (
        (1 - smoothing) * logits[np.arange(len(labels)), labels]
        + smoothing * logits.mean(axis=1)
    ).sum()
    low, high = 0.01, 100.0
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = (softmax(logits / mid) * logits).sum() > target
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
