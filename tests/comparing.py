"""Assertion helpers for comparing results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<double>": "DOUBLE[]",
}


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and NaNs last."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def open_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        columns = [(name, SQL_TYPES[dtype]) for name, dtype in result_df.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types))
        ), f"{columns} != {expected.types}"
        assert_same_rows(result_df, expected.fetchall())
