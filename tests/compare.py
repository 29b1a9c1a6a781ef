"""Test helpers for comparing rows regardless of order and running SQL against Parquet tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(folder: str | Path, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows and column order match, ignoring row order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert list(found) == list(wanted)
        is_equal = _is_close(list(found.values()), list(wanted.values()))
        assert is_equal, f"{found} is not {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    floats = [value for value in row.values() if isinstance(value, float)]
    return (
        exact_values,
        floats,
        [
            [round(x, 6) for x in value]
            for value in row.values()
            if isinstance(value, list)
        ],
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(found) is type(wanted) and found == wanted
