"""Tests for generic operators: grouping and joins on skewed keys, validity periods, connected components and bootstrap."""

import datetime
import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfmark.operators.bootstrap import bootstrap_shares
from shelfmark.operators.components import connected_components
from shelfmark.operators.grouping import (
    anti_join,
    lookup_join,
    semi_join,
    top_k_per_group,
    with_running_total,
)
from shelfmark.operators.periods import build_validity_periods
from shelfmark.operators.totals import sum_batch_arrays
from tests.compare import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_top_k_sorts_nulls_last_and_keeps_null_group(frame):
    df = frame(key=["a", "a", "a", None], value=[None, 2, 1, 5])
    assert collect_sorted_tuples(
        top_k_per_group(df, ["key"], ["value"], 2, "rank")
    ) == [(None, 5, 1), ("a", 1, 1), ("a", 2, 2)]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(100).withColumn("key", col("id") % 3), ["key"], ["id"], 5
        )
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_null_keys_never_match_in_semi_and_anti_joins(frame):
    left_df = frame(key=[1, 1, 2, None])
    right_df = frame(key=[1, 1, None])
    assert collect_sorted_tuples(semi_join(left_df, right_df, ["key"])) == [(1,), (1,)]
    assert collect_sorted_tuples(anti_join(left_df, right_df, ["key"])) == [
        (None,),
        (2,),
    ]


def test_lookup_join_splits_skewed_partition_when_joined_to_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS key"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert len(joined_df.collect()) == 2001
    assert "skew=true" in get_physical_plan(joined_df)


def test_running_totals_accumulate_across_buckets(frame, many_partitions):
    weights = random.Random(0).choices(range(9), k=50)
    df = frame(
        group=["a"] * 50 + [None] * 50, position=[*range(50)] * 2, weight=weights * 2
    )
    totals_df = with_running_total(
        df, "weight", ["group"], expr("position div 7"), ["position"]
    )
    assert collect_sorted_tuples(
        totals_df.select("group", "position", "preceding", "total")
    ) == [
        (group, position, preceding, sum(weights))
        for group in (None, "a")
        for position, preceding in enumerate(accumulate(weights[:-1], initial=0))
    ]


def test_validity_periods_span_minute_boundaries(frame):
    rng = random.Random(1)
    seconds = accumulate(
        rng.choices([1, 5, 20, 300, 90_000], weights=[8, 8, 4, 2, 1], k=400)
    )
    timestamps = [
        datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=offset)
        for offset in seconds
    ]
    leaves = rng.choices("aab", k=len(timestamps))
    starts, values = zip(
        *(
            (next(run)[0], leaf)
            for leaf, run in groupby(zip(timestamps, leaves), lambda event: event[1])
        )
    )
    df = frame(key=[1] * len(timestamps), time=list(map(str, timestamps)), leaf=leaves)
    periods_df = build_validity_periods(
        df.withColumn("time", col("time").cast("timestamp_ntz")), "key", "time", "leaf"
    )
    assert collect_sorted_tuples(periods_df.drop("key")) == list(
        zip(starts, [*starts[1:], None], values, [None, *values])
    )


def test_connected_components_handle_long_chains_and_star_graphs(
    frame, many_partitions
):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, spoke) for spoke in range(300, 599)),
        (600, 600),
    ]
    left, right = zip(*edges * 2)
    components_df = connected_components(
        frame(node=list(range(602))), frame(left=left, right=right)
    )
    assert collect_sorted_tuples(components_df) == [
        *((node, node // 300 * 300, 300) for node in range(600)),
        (600, 600, 1),
        (601, 601, 1),
    ]


def test_bootstrap_matches_direct_cluster_resampling(frame):
    rng = np.random.default_rng(3)
    trials = rng.integers(1, 30, 60)
    hits = rng.binomial(trials, rng.uniform(0.3, 1, 60))
    sample_indices = rng.integers(0, 60, (20_000, 60))
    hit_rates = bootstrap_shares(
        frame(n_trials=trials, n_hits=hits), 4000, seed=1
    ).toArrow()["share"]
    expected = np.percentile(
        hits[sample_indices].sum(axis=1) / trials[sample_indices].sum(axis=1),
        [5, 50, 95],
    )
    assert len(hit_rates) == 4000
    assert np.percentile(hit_rates, [5, 50, 95]) == pytest.approx(expected, abs=0.005)


def test_sum_batch_arrays_aggregates_across_partitions(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    assert sum_batch_arrays(
        spark.range(5, numPartitions=8), count_and_sum, (2,)
    ).tolist() == [5, 10]
