"""Tests that each built-in query with a reference SQL statement returns the same rows as that statement."""

import importlib
import re

import pytest

from shelfmark.queries.evaluation import threshold_sweep
from tests.compare import assert_same_rows, get_physical_plan, run_sql

TOPICS = (
    "runs",
    "text",
    "assignment",
    "evaluation",
    "catalogue",
    "maintenance",
    "learning",
)


def collect_documented_queries() -> list:
    cases = []
    for topic in TOPICS:
        queries, statements = (
            importlib.import_module(f"shelfmark.queries.{topic}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, statement in vars(statements).items():
            if name.isupper() and callable(
                query := getattr(queries, name.lower(), None)
            ):
                cases.append(pytest.param(query, statement, id=query.__name__))
    return cases


@pytest.mark.parametrize(("query", "statement"), collect_documented_queries())
def test_query_matches_sql_on_edge_cases_with_tiny_tiles(
    spark, odd_folder, tiny_tiles, query, statement
):
    expected = run_sql(odd_folder, statement)
    assert expected, "the odd catalogue should give every query something to return"
    assert_same_rows(query(spark, odd_folder), expected)


@pytest.mark.parametrize(("query", "statement"), collect_documented_queries())
def test_query_matches_sql_on_sample_tables(spark, sample_folder, query, statement):
    result = query(spark, sample_folder)
    assert_same_rows(result, run_sql(sample_folder, statement))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


def test_threshold_sweep_scans_products_three_times_without_joins(
    spark, odd_folder, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(threshold_sweep(spark, odd_folder))
    assert plan.count("sdm_train_test_nlp.parquet") == 3 and "Join" not in plan
