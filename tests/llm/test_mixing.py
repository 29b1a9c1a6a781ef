"""Tests that systematic sampling meets each source's target regardless of partitioning."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.mixing import (
    assign_round_robin_weights,
    replicate_rows,
    plan_mix,
    with_source_targets,
)
from shelfmark.llm.prefix_sums import with_suffix_sums
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, words


def assert_systematic_sample(rows: list[dict]) -> None:
    """Assert that each source's cumulative copy count, by descending size, is less than 1 from its expected value."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    for source_rows in by_source.values():
        expected = source_rows[0]["target"] / (source_rows[0]["source_size"] or 1)
        assert all(
            math.floor(expected) <= row["copies"] <= math.ceil(expected)
            for row in source_rows
        )
        for size in {row["size"] for row in source_rows}:
            assert (
                abs(
                    sum(
                        row["copies"] - expected
                        for row in source_rows
                        if row["size"] >= size
                    )
                )
                < 1
            )
        assert abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        ) <= max(row["size"] for row in source_rows)


def test_source_mix_query_meets_targets(spark, sample_folder):
    rows = rows_of(queries.source_mix(spark, sample_folder))
    expected = run_sql(sample_folder, queries_sql.MIX_TARGETS_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert_systematic_sample(rows)


def test_redistributes_excess_until_no_source_exceeds_max_epochs(frame):
    sources = frame(
        source=["a", "b", "c", "d"],
        source_size=[10, 100, 890, 0],
        weight=[5.0, 2.0, 1.0, 5.0],
    )
    targets_df = with_source_targets(sources, share=1, max_epochs=3).select(
        "source", "target"
    )
    assert collect_sorted_tuples(targets_df) == [
        ("a", 30),
        ("b", 300),
        ("c", 670),
        ("d", 0),
    ]
    assert (
        with_source_targets(sources, share=9, max_epochs=2)
        .agg(F.sum("target"))
        .first()[0]
        == 2000
    )


def test_handles_edge_cases_ties_duplicates_and_column_conflicts(documents):
    texts = [*EDGE_CASE_TEXTS, "word " * 100_000, *["same size"] * 30]
    ids = [None, None, *range(8), *[7] * 30]
    sources = [None, "B", "a", "é"] * 10
    docs = documents(
        texts, doc_id=ids, source=sources, size=["x"] * 40, position=["kept"] * 40
    )
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    assert collect_sorted_tuples(weights) == [(None, 5), ("B", 5), ("a", 2), ("é", 1)]
    rows = rows_of(plan_mix(docs, weights))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert all(
        row["size"] == len(words(row["text"])) and row["position"] == "kept"
        for row in rows
    )
    assert_systematic_sample(rows)


def test_assigns_weights_round_robin_across_range_partitions(documents, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [
        *sorted(
            {f"{letter}{number}" for letter in "aZé\uff21🌿" for number in range(100)}
        ),
        None,
    ]
    docs = documents(["text"] * 2 * len(names), source=names[::-1] * 2)
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(names, cycle((5, 2, 1)))
    )


def test_mix_depends_on_seed_but_not_partitioning(documents, frame):
    docs = documents(
        [prose(seed, 5 + seed % 3) for seed in range(300)],
        source=["hot", "hot", "rare"] * 100,
    )
    weights = frame(source=["hot", "rare"], weight=[1, 1])
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            replicate_rows(plan_mix(df, weights, seed=seed)).select("doc_id", "copy")
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    assert (
        len(set(baseline)) == len(baseline) == pytest.approx(900 / 5.5 + 900 / 7, abs=2)
    )


def test_unweighted_and_empty_sources_are_not_sampled(documents, frame):
    docs = documents(["a b", "c d", None], source=["wanted", "unlisted", "blank"])
    mix_df = plan_mix(
        docs,
        frame(source=["wanted", "blank", "absent"], weight=[1, 1, 1]),
        size=col("n_chars"),
    )
    assert collect_sorted_tuples(mix_df.select("doc_id", "size", "copies")) == [
        (0, 3, 2),
        (1, 3, 0),
        (2, 0, 0),
    ]


def test_documents_are_shuffled_once(spark, sample_folder, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(queries.source_mix(spark, sample_folder))
    assert (
        plan.count("Exchange hashpartitioning(cell_") == 2
    ), "once the documents, and once their cells"


def test_handles_empty_input(documents):
    docs = documents([])
    assert (
        replicate_rows(plan_mix(docs, assign_round_robin_weights(docs, (1,)))).collect()
        == []
    )


def test_suffix_sums_span_all_levels(frame):
    positions = sorted(
        {random.Random(seed).randrange(2 ** (seed % 30 + 1)) for seed in range(400)}
    )
    rows = [(group, position) for group in (None, "g") for position in positions]
    df = frame(group=[group for group, _ in rows], position=positions * 2)
    sums_df = with_suffix_sums(
        df, {"total": col("position")}, ["group"], "position", levels=2
    )
    assert collect_sorted_tuples(sums_df) == [
        (group, position, sum(p for p in positions if p > position))
        for group, position in rows
    ]
