"""Tests that approximate queries stay within their stated tolerance of the exact results."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pytest

from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.limits import TILE_ROWS
from shelfmark.operators.cells import CELL_KEYS
from shelfmark.operators.network import NetworkVectoriser
from shelfmark.plans import approximate as searches
from shelfmark.plans.assignment import best_categories
from shelfmark.queries import approximate, approximate_sql
from shelfmark.queries.inputs import assignment_inputs
from shelfmark.settings import THRESHOLD
from shelfmark.taxonomy import SDM
from tests import brute_force
from tests.compare import assert_same_rows, run_sql

MATCH_COLUMNS = ["scan_cd", "scan_cd_matched", SDM.leaf]
CATCH_ALL = "ASSORTED GOODS"


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request, configure) -> str:
    """Return the sample catalogue, or the edge-case catalogue with a row limit low enough to force cell tiling."""
    if request.param == "odd_folder":
        configure(TILE_ROWS.key, 32)
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_sample(large_sample_folder) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the deduplicated unlabelled and categorised rows that have a non-null ``vector``."""
    model = brute_force.ReferenceModel(large_sample_folder)
    labelled, unlabelled = brute_force.load_products(large_sample_folder, SDM)

    def with_vectors(rows: list[dict]) -> pd.DataFrame:
        distinct = (
            pd.DataFrame(rows)
            .filter(["scan_cd", "block", "leaf", "text"])
            .drop_duplicates()
        )
        return distinct.assign(vector=distinct.text.map(model.vector)).dropna(
            subset="vector"
        )

    return with_vectors(unlabelled), with_vectors(brute_force.filed(labelled))


@pytest.fixture
def pairs_scored(monkeypatch) -> Counter:
    """Count the row pairs per block that the approximate searches pass on for exact scoring."""
    counts = Counter()

    def search_spy(search, queries, catalogue, *args, **kwargs):
        query_counts, catalogue_counts = (
            df.select(*CELL_KEYS).toArrow().to_pandas().value_counts()
            for df in (queries, catalogue)
        )
        counts.update(
            (query_counts * catalogue_counts).groupby("block").sum().to_dict()
        )
        return search(queries, catalogue, *args, **kwargs)

    for name in ("best_matches", "scored_pairs"):
        monkeypatch.setattr(
            searches, name, partial(search_spy, getattr(searches, name))
        )
    return counts


def iter_block_scores(
    queries: pd.DataFrame, catalogue: pd.DataFrame
) -> Iterator[tuple]:
    catalogue_by_block = dict(list(catalogue.groupby("block")))
    for block, block_queries in queries[queries.block.isin(catalogue_by_block)].groupby(
        "block"
    ):
        yield block, block_queries, catalogue_by_block[block], np.stack(
            block_queries.vector
        ) @ np.stack(catalogue_by_block[block].vector).T


def assert_valid_pairs(actual: pd.DataFrame, exact_pairs: pd.DataFrame) -> None:
    joined = actual.merge(
        exact_pairs, on=MATCH_COLUMNS, how="left", suffixes=("", "_true")
    )
    errors = (
        joined.assign(
            error=(joined[SCORE_COLUMN] - joined[f"{SCORE_COLUMN}_true"]).abs()
        )
        .groupby(MATCH_COLUMNS)
        .error.min()
    )
    assert len(errors) == len(actual) > 0 and (errors < 1e-9).all()


@pytest.mark.parametrize(
    ("query", "statement", "matters_from"),
    [
        pytest.param(
            approximate.approx_best_match,
            approximate_sql.SAME_BLOCK_PAIRS,
            -1,
            id="same block",
        ),
        pytest.param(
            approximate.approx_unblocked_match,
            approximate_sql.ORPHAN_PAIRS,
            0.8,
            id="orphans",
        ),
    ],
)
def test_every_product_gets_valid_near_optimal_match(
    spark, folder, query, statement, matters_from
):
    actual = query(spark, folder).toPandas()
    pairs = pd.DataFrame(run_sql(folder, statement))
    best_scores = pairs.groupby("scan_cd")[SCORE_COLUMN].max()
    assert_valid_pairs(actual, pairs)
    assert sorted(actual.scan_cd) == best_scores.index.tolist()
    assert (best_scores - actual.set_index("scan_cd")[SCORE_COLUMN] <= 0.01)[
        best_scores >= matters_from
    ].mean() >= 0.95


def test_candidates_have_high_recall_and_no_false_positives(spark, folder):
    pairs = pd.DataFrame(run_sql(folder, approximate_sql.SAME_BLOCK_PAIRS))
    expected = pairs[pairs[SCORE_COLUMN].round(9) >= THRESHOLD]
    actual = approximate.approx_candidates(spark, folder).toPandas()
    assert_valid_pairs(actual, expected)
    assert len(actual) >= 0.95 * len(expected.drop_duplicates(MATCH_COLUMNS))


def test_best_match_keeps_recall_in_large_blocks_and_scores_fewer_pairs(
    spark, large_sample_folder, large_sample, pairs_scored
):
    actual = (
        approximate.approx_best_match(spark, large_sample_folder)
        .toPandas()
        .set_index("scan_cd")[SCORE_COLUMN]
    )
    blocks = list(iter_block_scores(*large_sample))
    scored_queries = pd.concat(
        queries.assign(best=scores.max(axis=1)) for _, queries, _, scores in blocks
    )
    best_scores = scored_queries.groupby("scan_cd").best.max()
    assert sorted(actual.index) == best_scores.index.tolist()
    within_tolerance = best_scores - actual[best_scores.index] <= 0.01
    keys_by_block = scored_queries.groupby("block").scan_cd.unique()
    recalls = {
        block: within_tolerance[keys].mean()
        for block, keys in keys_by_block.items()
        if len(keys) >= 200
    }
    assert (
        CATCH_ALL in recalls
        and min(recalls.values()) >= 0.95
        and within_tolerance.mean() >= 0.99
    )
    n_pairs = Counter({block: scores.size for block, *_, scores in blocks})
    assert (
        pairs_scored[CATCH_ALL] < 0.95 * n_pairs[CATCH_ALL]
        and pairs_scored.total() < 0.75 * n_pairs.total()
    )


def test_candidate_search_keeps_recall_in_large_blocks_and_scores_fewer_pairs(
    spark, large_sample_folder, large_sample, pairs_scored
):
    actual = {
        row[:3]
        for row in approximate.approx_candidates(spark, large_sample_folder).collect()
    }
    expected_by_block, n_pairs = {}, Counter()
    for block, queries, catalogue, scores in iter_block_scores(*large_sample):
        query_indices, match_indices = np.nonzero(scores.round(9) >= THRESHOLD)
        matches = catalogue.iloc[match_indices]
        expected_by_block[block] = set(
            zip(queries.scan_cd.values[query_indices], matches.scan_cd, matches.leaf)
        )
        n_pairs[block] = scores.size
    expected = set().union(*expected_by_block.values())
    assert actual <= expected and len(actual) >= 0.99 * len(expected)
    recalls = {
        block: len(pairs & actual) / len(pairs)
        for block, pairs in expected_by_block.items()
        if len(pairs) >= 200
    }
    assert CATCH_ALL in recalls and min(recalls.values()) >= 0.95
    assert (
        pairs_scored[CATCH_ALL] < 0.95 * n_pairs[CATCH_ALL]
        and pairs_scored.total() < 0.75 * n_pairs.total()
    )


def test_unblocked_match_recalls_strong_matches_and_scores_fewer_pairs(
    spark, large_sample_folder, large_sample, pairs_scored
):
    actual = (
        approximate.approx_unblocked_match(spark, large_sample_folder)
        .toPandas()
        .set_index("scan_cd")[SCORE_COLUMN]
    )
    queries, catalogue = large_sample
    orphans = queries[
        ~queries.scan_cd.isin(
            queries[queries.block.isin(catalogue.block.dropna())].scan_cd
        )
    ]
    scores = np.stack(orphans.vector) @ np.stack(catalogue.vector).T
    best_scores = (
        pd.Series(scores.max(axis=1), orphans.scan_cd).groupby("scan_cd").max()
    )
    assert sorted(actual.index) == best_scores.index.tolist()
    assert (best_scores - actual[best_scores.index] <= 0.02)[
        best_scores >= 0.8
    ].mean() >= 0.97
    assert pairs_scored.total() < 0.4 * scores.size


def test_index_supports_network_vectoriser_and_is_exact_at_max_search_radius(
    spark, odd_folder
):
    def load_network():
        return lambda texts: np.array(
            [[text.count(letter) - 0.7 for letter in "aeprst"] for text in texts]
        )

    unlabelled_df, labelled_df, vectoriser = assignment_inputs(spark, odd_folder, SDM)
    network_vectoriser = NetworkVectoriser(vectoriser.model, load_network).prepared_for(
        unlabelled_df, labelled_df
    )
    approx_df = searches.approx_best_categories(
        unlabelled_df, labelled_df, network_vectoriser, tolerance=0, reach=2
    )
    exact_df = best_categories(unlabelled_df, labelled_df, network_vectoriser)
    assert_same_rows(
        approx_df.select("scan_cd", SCORE_COLUMN),
        exact_df.select("scan_cd", SCORE_COLUMN),
    )


def test_score_quantiles_are_within_half_a_percent_in_rank(spark, folder):
    scores = {}
    for pair in run_sql(folder, approximate_sql.PAIR_SCORES):
        scores.setdefault(pair["category_l0_mch3"], []).append(pair[SCORE_COLUMN])
    actual = approximate.approx_score_quantiles(spark, folder).collect()
    assert {row.category_l0_mch3: row.n_pairs for row in actual} == {
        root: len(root_scores) for root, root_scores in scores.items()
    }
    for root, _, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low, high = np.quantile(
                scores[root],
                [probability - 0.005, probability + 0.005],
                method="inverted_cdf",
            )
            assert low - 1e-9 <= value <= high + 1e-9


@pytest.mark.parametrize("tables", ["odd_folder", "large_sample_folder"])
def test_backlog_estimates_are_within_three_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = {
        row[:2]: row[2:]
        for row in approximate.approx_backlog_size(spark, folder).collect()
    }
    expected = [
        tuple(row.values()) for row in run_sql(folder, approximate_sql.BACKLOG_SIZE)
    ]
    assert actual == {
        row[:2]: (row[2], *(pytest.approx(n, rel=0.03) for n in row[3:]))
        for row in expected
    }
