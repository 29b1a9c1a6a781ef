"""Quantisation and comparison of similarity scores.

The low-order bits of a dot product depend on summation order. Scores are therefore published at full precision but
compared at nine decimal places, which keeps thresholds and ties independent of hardware and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, rint

SCORE_COLUMN = "similarity_score"
SCORE_SCALE = 1e9


def grade(score: Column | str = SCORE_COLUMN) -> Column:
    """Quantise the score by multiplying by ``SCORE_SCALE`` and rounding to the nearest integer."""
    return rint((col(score) if isinstance(score, str) else score) * SCORE_SCALE)


def meets_threshold(threshold: float, score: Column | str = SCORE_COLUMN) -> Column:
    """Return whether the score is at least ``threshold``, compared at nine decimal places."""
    return grade(score) >= round(threshold * SCORE_SCALE)


def score_bucket(score: Column | str = SCORE_COLUMN) -> Column:
    """Bucket the score in steps of 0.001, giving about 2,000 buckets of at most a million quantised values each."""
    return floor(grade(score) / (SCORE_SCALE / 1000))


def score_percent(score: Column | str = SCORE_COLUMN) -> Column:
    """Return the quantised score as a percentage, rounded down to an integer."""
    return floor(grade(score) / (SCORE_SCALE / 100))


def min_passing_score(threshold: float | None) -> float:
    """Return the lowest unrounded score that meets ``threshold``, or negative infinity if it is ``None``."""
    if threshold is None:
        return float("-inf")
    return (round(threshold * SCORE_SCALE) - 0.5) / SCORE_SCALE
