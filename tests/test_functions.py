"""Tests for the column expressions."""

import pytest
from pyspark.sql import Column, DataFrame

from shelfmark.functions.draws import is_in_hash_sample, hash_bucket
from shelfmark.functions.scores import min_passing_score, meets_threshold, score_percent
from shelfmark.functions.text import has_letter, is_subsequence, tokens, wording
from shelfmark.functions.vectors import (
    distance,
    dot,
    is_finite_vector,
    normalise,
    vector_mean,
)
from tests.brute_force import draw


def values(df: DataFrame, column: Column) -> list:
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Don't 2x90ML", ["don", "t", "x", "ml"]),
        ("CRÈME Чай\tナミ", ["crème", "чай", "ナミ"]),
        ("crème 🌿 <b>", ["cre", "me", "b"]),
        ("12 / 24", []),
        ("", []),
        (None, None),
    ],
)
def test_tokens_are_lower_case_letter_runs(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(tokens("text"), has_letter("text")).first() == (
        expected,
        bool(expected),
    )


def test_normalised_text_ignores_pack_size(frame):
    assert (
        values(frame(text=["Green Tea 20G", "GREEN  TEA, 250 g"]), wording("text"))
        == ["green tea g"] * 2
    )


def test_subsequence_requires_every_letter_in_order(frame):
    df = frame(short=["bttry", "btty", "bttt", "byt", "batterys"], long=["battery"] * 5)
    assert values(df, is_subsequence("short", "long")) == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("fraction", [0, 0.1, 0.9, 1])
def test_hash_sample_matches_reference_hash(frame, fraction):
    keys = [*range(-200, 200), 2**63 - 1]
    assert values(frame(key=keys), is_in_hash_sample("key", fraction, seed=5)) == [
        draw(key, 5) < fraction for key in keys
    ]


def test_hash_bucket_matches_reference_hash(frame):
    keys = list(range(300))
    assert values(frame(key=keys), hash_bucket("key", 7)) == [
        int(7 * draw(key)) for key in keys
    ]


def test_scores_are_compared_at_nine_decimals(frame):
    scores = [0.8999999994, 0.8999999996, 0.9, 0.57, -0.001]
    expected = [False, True, True, False, False]
    assert values(frame(score=scores), meets_threshold(0.9, "score")) == expected
    assert [score > min_passing_score(0.9) for score in scores] == expected
    assert values(frame(score=scores), score_percent("score")) == [89, 90, 90, 57, -1]


@pytest.mark.parametrize(("p", "expected"), [(1, [3 / 7, -4 / 7]), (2, [0.6, -0.8])])
def test_normalise_scales_to_unit_norm_and_preserves_zero_vector(frame, p, expected):
    assert values(frame(v=[[3.0, -4.0], [0.0, 0.0]]), normalise("v", p)) == [
        expected,
        [0.0, 0.0],
    ]


def test_vector_arithmetic(frame):
    df = frame(a=[[1.0, 2.0], [3.0, 0.0]], b=[[4.0, 6.0], [3.0, 0.0]])
    assert values(df, dot("a", "b")) == [16, 9]
    assert values(df, distance("a", "b")) == [5, 0]
    assert values(df, vector_mean("a", 2)) == [[2, 1]]


def test_is_finite_vector_rejects_empty_null_and_non_finite_values(frame):
    df = frame(v=[[0.0], [], None, [1.0, None], [float("nan")], [float("-inf")]])
    assert values(df, is_finite_vector("v")) == [True] + [False] * 5


def test_vector_mean_handles_high_dimensional_vectors(frame):
    df = frame(v=[[1] * 768, [*[2] * 767, 4]])
    assert df.agg(vector_mean("v", 768)).first()[0] == [*[1.5] * 767, 2.5]
