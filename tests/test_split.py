"""Tests for the train/holdout split and query selection."""

import pytest

from shelfmark.operators.split import Split, select_queries, leaf_frequencies
from shelfmark.queries.inputs import read_products
from shelfmark.taxonomy import MCH
from tests.brute_force import draw
from tests.compare import collect_sorted_tuples

TRAIN_KEYS = [key for key in range(50) if draw(key) < 0.9]
HOLDOUT_KEYS = [key for key in range(50) if draw(key) >= 0.9]


def test_null_leaf_rows_are_split_by_product(frame):
    train_key = TRAIN_KEYS[0]
    unlabelled_key = TRAIN_KEYS[1]
    test_key = HOLDOUT_KEYS[-1]
    split = Split(
        frame(
            scan_cd=[train_key, train_key, unlabelled_key, test_key, test_key],
            leaf=["a", None, None, "a", None],
        )
    )
    assert collect_sorted_tuples(split.train) == [(train_key, "a")]
    assert collect_sorted_tuples(split.unused) == [(train_key, None)]
    assert collect_sorted_tuples(split.held_out) == [
        (unlabelled_key, None),
        (test_key, None),
        (test_key, "a"),
    ]


def test_split_is_independent_of_partitioning(spark, odd_folder):
    labelled = read_products(spark, odd_folder, MCH).labelled
    split_a, split_b = (Split(labelled.repartition(n)) for n in (3, 7))
    assert collect_sorted_tuples(split_a.train) == collect_sorted_tuples(split_b.train)
    assert split_a.train.join(split_b.held_out, "scan_cd").isEmpty()


@pytest.mark.parametrize("fraction", [0.5, 0.9])
def test_split_approximates_train_fraction_per_leaf(spark, fraction):
    labelled = spark.range(8000).selectExpr("id AS scan_cd", "id % 4 AS leaf")
    sizes = Split(labelled, fraction).train.groupBy("leaf").count().collect()
    assert [size / 2000 for _, size in sizes] == pytest.approx([fraction] * 4, abs=0.03)


def test_select_queries_keeps_lowest_eligible_key_per_description(frame):
    unlabelled = frame(
        scan_cd=[1, 2, 3, 4, 5, 6],
        scan_desc=["TEA", "TEA", "TEA", "TEA", None, None],
        text=["tea"] * 6,
        block=["unknown", None, "drinks", "drinks", "drinks", "drinks"],
    )
    queries = select_queries(unlabelled, frame(block=["drinks", "drinks", None]))
    assert collect_sorted_tuples(queries.select("scan_cd", "scan_desc")) == [
        (3, "TEA"),
        (5, None),
    ]


def test_leaves_are_ranked_across_partitions(frame, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes = {f"leaf {i}": 1 + i % 3 for i in range(200)}
    ranks = leaf_frequencies(
        frame(leaf=[leaf for leaf, size in sizes.items() for _ in range(size)])
    )
    expected = sorted(sizes, key=lambda leaf: (-sizes[leaf], leaf))
    assert collect_sorted_tuples(ranks.select("frequency_rank", "leaf")) == list(
        enumerate(expected, start=1)
    )
