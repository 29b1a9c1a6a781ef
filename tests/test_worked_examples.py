"""Test queries on small synthetic catalogues against hand-computed results.

Word embeddings are 2D compass directions with simple cosine similarities:
east . ene = 0.96, east . ne = 0.8, east . north = 0.
"""

import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.queries import assignment, evaluation, runs, text
from shelfmark.taxonomy import MCH, SDM, TAXONOMIES, Taxonomy
from tests import odd_catalogue
from tests.brute_force import draw
from tests.compare import collect_sorted_tuples

WORD_VECTORS = {
    "east": [25, 0],
    "ene": [24, 7],
    "ese": [24, -7],
    "ne": [20, 15],
    "north": [0, 25],
}
TRAIN_KEYS = [key for key in range(1000, 1100) if draw(key) < 0.9]
HOLDOUT_KEYS = [key for key in range(1000) if draw(key) >= 0.9]
MAY, JUNE, AUGUST = (datetime.datetime(2024, month, 1) for month in (5, 6, 8))


class Catalogue:
    """A test catalogue directory with initially empty product tables."""

    def __init__(self, spark, folder) -> None:
        self.spark = spark
        self.folder = odd_catalogue.write(folder, rows_per_table=0)
        vectors = pa.table(
            {
                "token": list(WORD_VECTORS),
                "embedding": pa.array(WORD_VECTORS.values(), pa.list_(pa.float32())),
            }
        )
        pq.write_table(vectors, folder / "word_vectors.parquet")

    def fill(self, table: str, logical_columns: str, rows: list[tuple]) -> None:
        taxonomy: Taxonomy = next(
            taxonomy for taxonomy in TAXONOMIES if table in taxonomy.product_tables
        )
        columns = [
            taxonomy.stored_names().get(name, name) for name in logical_columns.split()
        ]
        path = f"{self.folder}/{table}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in rows], pq.read_schema(path)
            ),
            path,
        )

    def answer(self, query) -> list[tuple]:
        rows = collect_sorted_tuples(query(self.spark, self.folder))
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]


@pytest.fixture
def catalogue(spark, tmp_path) -> Catalogue:
    return Catalogue(spark, tmp_path)


def test_assignment_status_reports_first_failure_reason(catalogue):
    labelled = [(6, "Z", "a", "ene"), (6, "Y", "a", "ese"), (7, "A", "a", "ene")]
    labelled += [(5, None, "a", "east"), (8, None, "b", "east")]
    catalogue.fill(SDM.labelled_table, "scan_cd leaf block text", labelled)
    unlabelled = [
        (1, "a", "east"),
        (2, "a", "north"),
        (3, None, "?"),
        (4, None, "east"),
        (4, "a", None),
        (5, "b", "east"),
    ]
    catalogue.fill(SDM.unlabelled_table, "scan_cd block text", unlabelled)
    assert catalogue.answer(assignment.assignment_status) == [
        (1, "assigned", "Y", 0.96),
        (2, "below_threshold", None, 0.28),
        (3, "no_vector", None, None),
        (4, "no_block", None, None),
        (5, "unknown_block", None, None),
    ]


def test_fallbacks_apply_in_order_and_count_distinct_products(catalogue):
    labelled = [(10, "P", "a", "ene", "north"), (11, "F", "a", "north", "east")]
    labelled += [
        (key, leaf, "b")
        for key, leaf in zip(
            [1, 1, 1, 2, 3, 4, 5, 6, 7, 8], [*"AAACCBB", None, None, None]
        )
    ]
    catalogue.fill(SDM.labelled_table, "scan_cd leaf block text full_desc", labelled)
    unlabelled = [
        (1, "a", "east", "east"),
        (2, "a", None, "ese"),
        (3, "b", "east"),
        (3, "a"),
        (4, None, "east", "east"),
    ]
    catalogue.fill(SDM.unlabelled_table, "scan_cd block text full_desc", unlabelled)
    assert catalogue.answer(assignment.fallback_assignment) == [
        (1, "partial", "P", 0.96),
        (2, "full", "F", 0.96),
        (3, "block", "B", None),
        (4, "none", None, None),
    ]


def test_parent_block_match_uses_most_frequent_parent_and_skips_assigned_products(
    catalogue,
):
    parents = [
        ("a", "Q"),
        ("a", "P"),
        ("a", None),
        ("a", None),
        ("b", "P"),
        ("c", "P"),
        ("c", "Q"),
        ("c", "Q"),
    ]
    parents += [("d", None), ("e", None)]
    catalogue.fill(
        MCH.labelled_table, "scan_cd leaf parent", [(1, *pair) for pair in parents]
    )
    labelled = [(9, None, "b", "east"), (12, "A", "b", "ene"), (11, "B", "b", "ese")]
    labelled += [(10, "C", "c", "east"), (13, "E", "e", "east")]
    catalogue.fill(SDM.labelled_table, "scan_cd leaf block text", labelled)
    unlabelled = [
        (1, "a", "east"),
        (2, "b", "east"),
        (3, "d", "east"),
        (4, "a", "north"),
    ]
    catalogue.fill(SDM.unlabelled_table, "scan_cd block text", unlabelled)
    assert catalogue.answer(assignment.parent_block_match) == [(1, 11, "B", 0.96)]


def test_review_queue_contains_only_low_margin_matches_between_distinct_leaves(
    catalogue,
):
    candidates = {
        "tie": [
            (None, "east"),
            ("C", "ene"),
            ("B", "ese"),
            ("A", "ene"),
            ("A", "north"),
        ],
        "clear": [("A", "east"), ("B", "ene")],
        "alone": [("A", "east"), ("A", "east"), (None, "east")],
        "weak": [("A", "ne"), ("B", "ne")],
    }
    keys = count(10)
    labelled = [
        (next(keys), leaf, block, description)
        for block, rows in candidates.items()
        for leaf, description in rows
    ]
    catalogue.fill(SDM.labelled_table, "scan_cd leaf block text", labelled)
    catalogue.fill(
        SDM.unlabelled_table,
        "scan_cd block text",
        [(*row, "east") for row in enumerate(candidates, 1)] * 2,
    )
    assert catalogue.answer(assignment.review_queue) == [(1, "A", 0.96, "B", 0.96)]


def test_department_threshold_requires_10_matches_at_90_percent_precision(catalogue):
    labels = [("A", "food", "a"), ("0", "tied", "a"), ("A", None, "b")]
    train = [(key, *row, "east") for key, row in zip(TRAIN_KEYS, labels)]
    cases = [("A", "a", "ene"), ("A", "b", "east")] * 9 + [
        ("B", "a", "ene"),
        ("B", "a", "ne"),
        (None, "a", "east"),
    ]
    test = [
        (key, leaf, "own", block, None, description)
        for key, (leaf, block, description) in zip(HOLDOUT_KEYS, cases)
    ]
    catalogue.fill(
        SDM.labelled_table, "scan_cd leaf root block text test_text", train + test
    )
    actual = catalogue.answer(evaluation.threshold_by_department)
    assert actual == [(None, 9, None, None, None), ("food", 11, 81, 10, 9)]


def test_accuracy_by_novelty_identifies_duplicates_by_tokens_and_block(catalogue):
    train = [(TRAIN_KEYS[0], "A", "a", "East 500"), (TRAIN_KEYS[1], "B", "a", "east")]
    cases = [("A", "a", "EAST 12", "ene"), (None, "a", "east", "east")]
    cases += [("B", "a", "ene", "east"), ("A", "b", "east", "east")]
    test = [(key, *case) for key, case in zip(HOLDOUT_KEYS, cases)]
    catalogue.fill(
        SDM.labelled_table, "scan_cd leaf block text test_text", train + test
    )
    assert catalogue.answer(evaluation.accuracy_by_novelty) == [
        (False, 2, 1, 0, 0),
        (True, 2, 2, 1, 0.5),
    ]


def test_split_balance_counts_distinct_products_with_non_null_leaf(catalogue):
    rows = [
        (TRAIN_KEYS[0], "A"),
        (TRAIN_KEYS[0], "A"),
        (HOLDOUT_KEYS[0], "A"),
        (HOLDOUT_KEYS[0], "B"),
        (TRAIN_KEYS[1], None),
    ]
    catalogue.fill(MCH.labelled_table, "scan_cd leaf", rows)
    assert catalogue.answer(runs.split_balance) == [("A", 1, 1, 0.5), ("B", 0, 1, 0)]


def test_vocabulary_drift_counts_oov_token_as_new_in_first_month_only(catalogue):
    rows = [
        (1, "the east west west sud", MAY),
        (2, "west up", JUNE),
        (3, "down", None),
        (4, None, AUGUST),
    ]
    catalogue.fill(SDM.unlabelled_table, "scan_cd text updated_at", rows)
    assert catalogue.answer(text.vocabulary_drift) == [
        (MAY.date(), 4, 0.75, 2),
        (JUNE.date(), 2, 1, 1),
    ]


def test_refresh_changes_keeps_existing_match_on_tie_and_ignores_null_leaves(catalogue):
    candidates = [
        ("A", "ene", MAY),
        ("0", "ese", AUGUST),
        (None, "east", AUGUST),
        ("N", "north", AUGUST),
    ]
    labelled = [("a", key, *row) for key, row in zip(TRAIN_KEYS, candidates)]
    catalogue.fill(MCH.labelled_table, "block scan_cd leaf text updated_at", labelled)
    unlabelled = [
        (5, "SAME", "east", MAY),
        (6, "MOVES", "north", MAY),
        (7, "NEW", "ene", AUGUST),
        (8, None, "north", MAY),
    ]
    unlabelled += [(9, "GOES", "east", MAY), (1, "GOES", "?", AUGUST)]
    catalogue.fill(
        MCH.unlabelled_table,
        "block scan_cd scan_desc text updated_at",
        [("a", *row) for row in unlabelled],
    )
    assert catalogue.answer(runs.refresh_changes) == [
        ("GOES", None, None, "A", 0.96, "dropped"),
        ("MOVES", "N", 1, "A", 0.28, "moved"),
        ("NEW", "A", 1, None, None, "added"),
    ]
