"""Tests for importing pretrained vectors, lemmas and stop words as a saved text model."""

from functools import partial

import pytest

from shelfmark.sources.pretrained import import_model, imported_entries
from tests.compare import collect_sorted_tuples

SOURCE_LINES = {
    "stop_words": ["The", "the", "", " don't "],
    "lemmas": ["Teas\tTea", "a,b\t->", "dry -> dried"],
    "vectors": [
        "7 2",
        "Tea 9 9",
        "tea 3 4 ",
        "Acme 1 0",
        "ACME 2 0",
        "7up 0 0",
        "42 1e-1 -5",
        "new york 1 1",
    ],
}
EXPECTED_ENTRIES = [
    ("lemma", "Teas", "Tea", None, None),
    ("lemma", "a,b", "->", None, None),
    ("lemma", "dried", "dry", None, None),
    ("stop", "don't", None, None, None),
    ("stop", "the", None, None, None),
    ("vector", "42", None, "42", [pytest.approx(0.1), -5]),
    ("vector", "7up", None, "7up", [0, 0]),
    ("vector", "acme", None, "ACME", [2, 0]),
    ("vector", "tea", None, "tea", [3, 4]),
]


@pytest.fixture
def import_lines(spark, tmp_path):
    def run_import(**files: list[str]) -> str:
        for name, lines in files.items():
            (tmp_path / name).write_text("\r\n".join(lines))
        paths = {name: str(tmp_path / name) for name in files}
        return import_model(
            spark, f"{tmp_path}/model", **paths, refresh_date="2025-01-15"
        )

    return partial(run_import, **SOURCE_LINES)


def test_import_ignores_line_order_and_duplicates(spark, import_lines, tmp_path):
    for files in (
        SOURCE_LINES,
        {name: lines[::-1] * 2 for name, lines in SOURCE_LINES.items()},
    ):
        assert (
            folder := import_lines(**files)
        ) == f"{tmp_path}/model/refresh_date=2025-01-15"
        assert (
            collect_sorted_tuples(imported_entries(spark, folder)) == EXPECTED_ENTRIES
        )


def test_truncated_vector_file_does_not_overwrite_saved_model(spark, import_lines):
    folder = import_lines()
    with pytest.raises(ValueError, match="from 1 to 2 numbers"):
        # Simulate a truncated download with an incomplete last line.
        import_lines(vectors=["tea 3 4", "soap 1"])
    assert collect_sorted_tuples(imported_entries(spark, folder)) == EXPECTED_ENTRIES
