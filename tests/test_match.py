"""Tests that tiled similarity search matches brute force and stays bounded on skewed blocks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.limits import BROADCAST_BYTES, TILE_ROWS
from shelfmark.operators.components import connected_components, build_similarity_edges
from shelfmark.operators.match import (
    best_matches,
    find_nearest_neighbours,
    scored_pairs,
)
from shelfmark.operators.scoring import MIN_SCREENED_COLUMNS
from shelfmark.operators.support import leaf_support, mutual_leaf_support
from shelfmark.operators.tiling import IS_QUERY, TILE, Tiling, partition_into_tiles
from shelfmark.operators.vector_sources import STORED_FEATURES
from shelfmark.plans.assignment import best_categories
from shelfmark.queries.inputs import assignment_inputs
from shelfmark.taxonomy import MCH
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_tuples

THRESHOLD = 0.95
PAIR = ["scan_cd", "leaf", "scan_cd_matched", "leaf_matched", SCORE_COLUMN]
TIE_BREAK_COLUMNS = ["scan_cd_matched", "leaf_matched", "leaf"]


def products(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate random products with one hot block and one hot key. Vectors lie on a lattice, so many scores tie."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-2, 3, (n_rows, 4)).astype(float)
    return pd.DataFrame(
        {
            "scan_cd": np.where(
                rng.random(n_rows) < 0.1, 7, rng.integers(0, 1000, n_rows)
            ),
            "leaf": rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n_rows),
            "block": rng.choice(
                ["hot", "small", f"only {seed}", None],
                n_rows,
                p=[0.85, 0.09, 0.03, 0.03],
            ),
            "features": list(
                vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            ),
        }
    )


def all_pairs(queries: pd.DataFrame, catalogue: pd.DataFrame) -> pd.DataFrame:
    """Return all pairs within each block, sorted by descending score."""
    pairs = queries.dropna(subset="block").merge(
        catalogue, on="block", suffixes=("", "_matched")
    )
    pairs[SCORE_COLUMN] = (
        np.array(pairs.features.tolist()) * np.array(pairs.features_matched.tolist())
    ).sum(axis=1)
    pairs["rounded"] = pairs[SCORE_COLUMN].round(9)
    return pairs.sort_values(
        ["rounded", *TIE_BREAK_COLUMNS], ascending=[False, True, True, True]
    )


QUERIES = products(400, seed=0)
CATALOGUE = products(MIN_SCREENED_COLUMNS + 300, seed=1)


@pytest.fixture(scope="module")
def pairs() -> pd.DataFrame:
    return all_pairs(QUERIES, CATALOGUE)


@pytest.fixture(params=["one wide tile", "grid"])
def sides(request, frame, configure):
    if request.param == "grid":
        configure(TILE_ROWS.key, 128)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    return [frame(**side.to_dict("list")) for side in (QUERIES, CATALOGUE)]


def test_scored_pairs_filters_by_threshold(sides, pairs):
    actual = scored_pairs(*sides, STORED_FEATURES, min_score=THRESHOLD)
    assert_same_rows(actual, pairs[pairs.rounded >= THRESHOLD][PAIR].to_dict("records"))


@pytest.mark.parametrize("unlike", [None, "leaf"])
def test_best_matches(sides, pairs, unlike):
    eligible_pairs = pairs[pairs.leaf != pairs.leaf_matched] if unlike else pairs
    actual = best_matches(*sides, STORED_FEATURES, unlike=unlike)
    assert_same_rows(
        actual, eligible_pairs.drop_duplicates("scan_cd")[PAIR].to_dict("records")
    )


@pytest.mark.parametrize(
    ("distinct", "unlike"), [("scan_cd", None), ("leaf", None), ("scan_cd", "scan_cd")]
)
def test_nearest_distinct_neighbours(sides, pairs, distinct, unlike):
    eligible_pairs = pairs[pairs.scan_cd != pairs.scan_cd_matched] if unlike else pairs
    ordered = eligible_pairs.sort_values(
        ["rounded", f"{distinct}_matched"], ascending=[False, True], kind="stable"
    )
    neighbours = ordered.drop_duplicates(["scan_cd", f"{distinct}_matched"])[PAIR]
    ranked = neighbours.assign(match_rank=neighbours.groupby("scan_cd").cumcount() + 1)
    actual = find_nearest_neighbours(
        *sides, STORED_FEATURES, 3, distinct=[distinct], unlike=unlike
    )
    assert_same_rows(actual, ranked[ranked.match_rank <= 3].to_dict("records"))


def test_leaf_support_counts_distinct_products(sides, pairs):
    expected = (
        pairs[pairs.rounded >= THRESHOLD]
        .groupby(["scan_cd", "leaf_matched"])
        .scan_cd_matched.nunique()
    )
    actual = leaf_support(*sides, STORED_FEATURES, THRESHOLD, best_leaves=2).where(
        "n_close > 0"
    )
    assert {
        (row.scan_cd, row.leaf_matched): row.n_close for row in actual.collect()
    } == expected.to_dict()


def test_mutual_leaf_support_excludes_self_matches(sides):
    matches = all_pairs(CATALOGUE, CATALOGUE).query(
        f"rounded >= {THRESHOLD} and scan_cd != scan_cd_matched"
    )
    expected = matches.groupby(
        ["scan_cd", "leaf", "leaf_matched"]
    ).scan_cd_matched.nunique()
    actual = mutual_leaf_support(sides[1], STORED_FEATURES, THRESHOLD)
    assert {
        (row.scan_cd, row.leaf, row.leaf_matched): row.n_close
        for row in actual.collect()
    } == expected.to_dict()


def test_falls_back_to_join_when_grids_exceed_broadcast_limit(
    frame, pairs, tiny_tiles, configure
):
    configure(BROADCAST_BYTES.key, 1)
    actual = best_matches(
        *(frame(**side.to_dict("list")) for side in (QUERIES, CATALOGUE)),
        STORED_FEATURES,
    )
    assert_same_rows(actual, pairs.drop_duplicates("scan_cd")[PAIR].to_dict("records"))


def test_screening_preserves_score_differences_below_float32_precision(frame):
    keys = np.arange(2 * MIN_SCREENED_COLUMNS)
    angles = 1 + np.arccos(0.9 + 2e-9 * (keys - 1500))
    catalogue = frame(
        scan_cd=keys,
        block=keys * 0,
        features=list(np.column_stack([np.cos(angles), np.sin(angles)])),
    )
    query = frame(scan_cd=[0], block=[0], features=[[np.cos(1), np.sin(1)]])
    matches = scored_pairs(query, catalogue, STORED_FEATURES, min_score=0.9)
    assert (
        sorted(row.scan_cd_matched for row in matches.collect()) == keys[1500:].tolist()
    )
    assert (
        best_matches(query, catalogue, STORED_FEATURES).first().scan_cd_matched
        == keys[-1]
    )


def test_block_of_duplicates_is_partitioned_into_balanced_tiles(spark, configure):
    configure(TILE_ROWS.key, 200)
    duplicates = spark.range(3000).selectExpr(
        "7 AS scan_cd", "'hot' AS block", "array(1D) AS features"
    )
    tiled = partition_into_tiles(
        duplicates, duplicates, STORED_FEATURES, ["block"], Tiling()
    )
    tile_sizes = tiled.groupBy(TILE, spark_partition_id()).agg(
        count_if(IS_QUERY), count_if(~col(IS_QUERY))
    )
    _, partition_ids, heights, widths = np.array(tile_sizes.collect()).T
    assert (heights * widths).sum() == 3000**2
    assert max(*heights, *widths) <= 220
    assert np.ptp(np.bincount(partition_ids)) <= 1


def test_identical_products_avoid_quadratic_work(spark, vectoriser):
    n_products = 300_000
    df = spark.range(n_products).selectExpr(
        "id AS scan_cd", "'a' AS leaf", "'hot' AS block", "'Tea ' || id AS text"
    )
    matches = best_matches(df, df, vectoriser, unlike="scan_cd")
    assert collect_sorted_tuples(matches.groupBy("scan_cd_matched").count()) == [
        (0, n_products - 1),
        (1, 1),
    ]
    support = mutual_leaf_support(df, vectoriser, THRESHOLD)
    assert collect_sorted_tuples(support.groupBy("n_close").count()) == [
        (n_products - 1, n_products)
    ]
    groups = connected_components(
        df.selectExpr("scan_cd AS node"),
        build_similarity_edges(df, vectoriser, THRESHOLD),
    )
    assert collect_sorted_tuples(
        groups.select("component", "component_size").distinct()
    ) == [(0, n_products)]


def test_matching_shuffles_once_and_prunes_unused_description(spark, sample_folder):
    plan = get_physical_plan(
        best_categories(*assignment_inputs(spark, sample_folder, MCH))
    )
    scoring_subplan = plan[plan.index("MapInArrow") :]
    assert scoring_subplan.count("Exchange") == 1
    assert "Join" not in plan and "full_desc" not in plan
