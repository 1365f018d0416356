"""Helpers that compare results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(element) for element in value)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) for value in row if isinstance(value, float) and value == value
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def to_sorted_rows(table: DataFrame | Iterable) -> list[tuple]:
    """Return all rows as plain tuples in a canonical order."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(plain, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> int:
    """Assert that a DataFrame matches a DuckDB query's columns and rows; return the row count."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(query)
        assert result_df.columns == relation.columns
        expected = relation.fetchall()
    assert_rows_equal(result_df, expected)
    return len(expected)


def read_part_files(folder: Path) -> str:
    """Concatenate the text of a folder's part files in filename order."""
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))
