"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def rows_of(table: pa.Table | DataFrame) -> list[dict]:
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def _sort_key(row: dict, columns: list[str]) -> tuple:
    exact_values = [
        repr(_normalize_value(row[c])) for c in columns if not isinstance(row[c], float)
    ]
    return exact_values, [f"{row[c]:.6g}" for c in columns if isinstance(row[c], float)]


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates.

    Only the columns of ``expected`` are compared. Floats use a tolerance of 1e-9.
    """
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    actual, expected = (
        sorted(rows, key=lambda r: _sort_key(r, columns)) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(actual_row[c], expected_row[c]) for c in columns
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, extra_cols: tuple[str, ...] = ()
) -> None:
    """Assert that ``df`` matches the schema and rows of the DuckDB query, ignoring ``extra_cols``."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert [
        c for c in actual.column_names if c not in extra_cols
    ] == expected.column_names
    assert [
        actual.schema.field(f.name).type for f in expected.schema
    ] == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))
