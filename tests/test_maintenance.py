"""Tests that persisted results support repeated updates and recover from partial writes."""

import datetime

import pytest
from pyspark.sql.functions import coalesce, lit

from shelfmark.plans.maintenance import (
    AssignmentTable,
    CandidateTable,
    ProductBatch,
    backfill_log,
)
from shelfmark.queries.inputs import read_products
from shelfmark.queries.maintenance import CHANGES_FROM, QUARTER_STARTS
from shelfmark.queries.maintenance_sql import INCREMENTAL_CANDIDATES, METRICS_BACKFILL
from shelfmark.settings import THRESHOLD, preset
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.products import updated_before
from shelfmark.sources.versioned import VersionedTable
from shelfmark.taxonomy import MCH, SDM
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), ["key"], most_changes=2)


def test_upserts_replace_by_key_and_are_compacted(table, frame, tmp_path):
    assert table.read() is None
    for version in range(5):
        table.upsert(frame(key=[None, f"k{version}"], value=[version, version]))
        assert collect_sorted_tuples(table.read()) == [
            (None, version),
            *((f"k{n}", n) for n in range(version + 1)),
        ]
    assert sorted(path.name for path in tmp_path.glob("full-*")) == [
        "full-00000000",
        "full-00000003",
    ]


def test_only_latest_version_can_be_replayed(table, frame):
    for version, value in [(0, "first"), (1, "second"), (1, "replayed")]:
        table.upsert(frame(key=["k"], value=[value]), version)
    assert collect_sorted_tuples(table.read()) == [("k", "second")]
    with pytest.raises(ValueError, match="cannot go back"):
        table.upsert(frame(key=["k"], value=["restarted"]), 0)


def test_partial_write_is_ignored_and_then_overwritten(table, frame, tmp_path):
    table.upsert(frame(key=["k"], value=[1]))
    (tmp_path / "changes-00000001").mkdir()
    # Simulate a truncated Parquet file left by a killed writer.
    (tmp_path / "changes-00000001" / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_sorted_tuples(table.read()) == [("k", 1)]
    table.upsert(frame(key=["k"], value=[2]))
    assert collect_sorted_tuples(table.read()) == [("k", 2)]


def test_assignment_merge_is_idempotent(spark, frame, tmp_path):
    assignments = AssignmentTable(spark, str(tmp_path), MCH)
    assignments.merge(
        frame(scan_cd=[1, 2, 3], leaf=["a", "a", "a"], similarity_score=[0.5] * 3),
        "2024-07-01",
    )
    for _ in range(2):
        assignments.merge(
            frame(scan_cd=[2, 3, 4], leaf=["a", "b", "b"], similarity_score=[0.9] * 3),
            "2025-01-15",
        )
        assert collect_sorted_tuples(assignments.table.read()) == [
            (1, "a", 0.5, "2024-07-01", None),
            (2, "a", 0.5, "2024-07-01", None),
            (3, "b", 0.9, "2025-01-15", "a"),
            (4, "b", 0.9, "2025-01-15", None),
        ]


def test_candidate_update_is_idempotent(spark, odd_folder, vectoriser, tmp_path):
    products = read_products(spark, odd_folder, SDM)
    is_existing = coalesce(updated_before(CHANGES_FROM), lit(True))
    existing, changes = (
        ProductBatch(products.labelled.filter(c), products.unlabelled.filter(c))
        for c in (is_existing, ~is_existing)
    )
    candidates = CandidateTable(spark, str(tmp_path), SDM, vectoriser, THRESHOLD)
    candidates.rebuild(existing)
    candidates.update(existing, changes)
    candidates.update(existing, changes)
    assert_same_rows(candidates.read(), run_sql(odd_folder, INCREMENTAL_CANDIDATES))


def test_update_writes_only_pairs_of_changed_products(
    spark, frame, vectoriser, tmp_path
):
    def make_products(keys: list[int], texts: list[str], month: int):
        constant_columns = {
            "block": "a",
            "leaf": "x",
            "updated_at": datetime.datetime(2024, month, 1),
        }
        return frame(
            scan_cd=keys,
            text=texts,
            **{name: [value] * len(keys) for name, value in constant_columns.items()},
        )

    existing = ProductBatch(
        make_products([10, 11], ["tea", "soap"], 5),
        make_products([1, 2], ["tea", "tea"], 5),
    )
    candidates = CandidateTable(spark, str(tmp_path), SDM, vectoriser, 0.99)
    candidates.rebuild(existing)
    candidates.update(
        existing,
        ProductBatch(
            make_products([10], ["battery"], 4), make_products([2], ["soap"], 6)
        ),
    )
    written_df = spark.read.parquet(f"{tmp_path}/changes-00000001").select(
        *candidates.PAIR, SDM.leaf
    )
    assert collect_sorted_tuples(written_df) == [(2, 10, None), (2, 11, "x")]
    assert collect_sorted_tuples(
        candidates.read().select(*candidates.PAIR, "carried_over")
    ) == [(1, 10, True), (2, 11, False)]


def test_backfill_adds_only_missing_dates(spark, odd_folder, vectoriser, tmp_path):
    labelled_df = read_products(spark, odd_folder, MCH).labelled
    outputs = Outputs.under(spark, str(tmp_path))
    for dates in (QUARTER_STARTS[:2], QUARTER_STARTS, QUARTER_STARTS):
        backfill_log(labelled_df, dates, preset("mch"), vectoriser, outputs)
    assert_same_rows(outputs.log(MCH), run_sql(odd_folder, METRICS_BACKFILL))
