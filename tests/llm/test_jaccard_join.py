"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pytest

from shelfmark.limits import BROADCAST_BYTES
from shelfmark.llm import jaccard_join as joins
from shelfmark.llm import queries
from shelfmark.llm.lsh_forest import DIGITS, LshForest, prefix_lengths
from shelfmark.llm.sieve import split_by_bloom_filter
from tests.compare import rows_of, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    perturb_text,
    load_sample_documents,
    words,
)


def brute_force_similar_pairs(
    texts: list[str | None], threshold: float = 0.8, width: int = 5
) -> dict[tuple[int, int], float]:
    def get_shingles(tokens: list[str]) -> set[tuple[str, ...]]:
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
            if tokens
        }

    shingles = [get_shingles(words(text)) for text in texts]
    overlaps = (
        (i, j, len(shingles[i] & shingles[j]))
        for i, j in combinations(range(len(shingles)), 2)
    )
    similarities = {
        (i, j): n / (len(shingles[i]) + len(shingles[j]) - n)
        for i, j, n in overlaps
        if n
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_components(texts: list[str | None]) -> list[tuple[int, ...]]:
    edges = brute_force_similar_pairs(texts)
    component_ids = list(range(len(texts)))
    while unmerged_edges := [
        (i, j) for i, j in edges if component_ids[i] != component_ids[j]
    ]:
        for i, j in unmerged_edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    degrees = Counter(node for edge in edges for node in edge)
    sizes = Counter(component_ids)
    return [
        (i, component_ids[i], degrees[i], sizes[component_ids[i]])
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def tangle() -> list[str | None]:
    """Return texts that cover the difficult cases of near-duplicate detection.

    Includes variants on both sides of the threshold, exact duplicates, a transitive chain, texts with a shared
    passage, and a pair with a similarity of exactly 0.8.
    """
    chain_words = words(prose(2, 400))
    long_text = prose(3, 60_000)
    return [
        *(perturb_text(prose(0), seed, seed % 3) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{prose(1, 80)} {prose(seed, seed % 20)}" for seed in range(100, 140)),
        *(
            "a b c d e f g h",
            "a b c d e f g h i",
            "x " * 9,
            "x " * 20,
            "two  words",
            "One",
        ),
        *(
            long_text,
            perturb_text(long_text, 0, 500),
            long_text[:1000] + prose(4, 60_000),
        ),
        *EDGE_CASE_TEXTS,
        None,
    ]


def test_components_and_degrees_match_brute_force_with_small_tiles(
    documents, tangle, monkeypatch, configure
):
    monkeypatch.setattr(joins, "TILE_TEXTS", 24)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    docs_df = documents(
        tangle, digest=["kept"] * len(tangle), class_id=["replaced"] * len(tangle)
    )
    result_df = joins.jaccard_join(docs_df).select(
        "doc_id", "class_id", "n_links", "class_size", "digest"
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, "kept") for row in brute_force_components(tangle)
    ]


def test_deduplication_matches_brute_force_components(documents, tangle, monkeypatch):
    monkeypatch.setattr(joins, "TILE_TEXTS", 3)
    deduped_df = joins.drop_near_duplicates(documents(tangle))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[1] for row in brute_force_components(tangle)}
    )


def test_deduplicating_large_cluster_compares_few_pairs(spark, documents, monkeypatch):
    n_pairs = spark.sparkContext.accumulator(0)
    original_verify = joins.verify

    def counting_verify(tile, is_left, is_right, *args):
        n_pairs.add(int(is_left.sum() * is_right.sum()))
        return original_verify(tile, is_left, is_right, *args)

    monkeypatch.setattr(joins, "TILE_TEXTS", 16)
    monkeypatch.setattr(joins, "verify", counting_verify)
    texts = [f"{prose(0)} {i}" for i in range(1500)]
    assert [
        row.doc_id for row in joins.drop_near_duplicates(documents(texts)).collect()
    ] == [0]
    assert n_pairs.value < 0.1 * len(texts) ** 2 / 2


def test_similarities_are_exact_with_custom_threshold_and_width(documents, tangle):
    texts = list(dict.fromkeys(tangle))
    pairs_df = joins.find_similar_pairs(
        documents(texts), LshForest(threshold=0.6, width=3)
    )
    assert collect_sorted_tuples(pairs_df) == [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(texts, 0.6, 3).items()
    ]


def test_near_duplicate_query_matches_brute_force(spark, sample_folder):
    texts = [
        row["text"]
        for row in sorted(
            load_sample_documents(sample_folder), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_join(spark, sample_folder)
    ) == brute_force_components(texts)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(documents, configure):
    configure(BROADCAST_BYTES.key, 1)
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, perturb_text(text_a, 0)),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (7, None),
    ]
    ids, texts = map(list, zip(*rows))
    docs_df = documents(texts, doc_id=ids, row=[1] * 8, component=[2] * 8)
    deduped_df = joins.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (None, text_c),
        *sorted([(5, text_a), (5, text_b)]),
        (7, None),
    ]


def test_prefixes_shorten_to_meet_target_recall(spark, documents):
    def get_lengths(sketches_df, **forest_kwargs) -> list[int]:
        return prefix_lengths(LshForest(**forest_kwargs), sketches_df)

    sketches_df = (
        documents([prose(seed) for seed in range(200)])
        .select(LshForest().sketch("text").alias("s"))
        .select("s.*")
    )
    low_recall = get_lengths(sketches_df, recall=0.9)
    default = get_lengths(sketches_df)
    assert (
        set(low_recall) == {DIGITS}
        and len(low_recall) < len(default)
        and max(default) < DIGITS
    )
    late_matches_df = spark.range(1000).selectExpr(
        f"{4 * LshForest().trees} AS found_at"
    )
    assert min(get_lengths(late_matches_df)) == DIGITS - 4 < min(default)


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_passed"), [(BROADCAST_BYTES.default, 1200), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, configure, broadcast_bytes, most_passed
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    passed, rejected = (
        collect_sorted_tuples(df)
        for df in split_by_bloom_filter(spark.range(20_000), spark.range(1000), "id")
    )
    assert sorted(passed + rejected) == [(key,) for key in range(20_000)]
    assert passed[999] == (999,) and len(passed) <= most_passed


def test_empty_input_returns_no_rows(documents):
    assert rows_of(joins.jaccard_join(documents([]))) == []
