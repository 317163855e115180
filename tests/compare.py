"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shipgauge import crosscheck

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(staging_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a staging folder."""
    connection = duckdb.connect()
    for path in Path(staging_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def fetch_sql_rows(
    staging_dir: str, query_name: str, select: str = "SELECT * FROM result"
) -> list[tuple]:
    """Return the rows of a cross-check query, or of a ``select`` statement over its result."""
    with connect_duckdb(staging_dir) as connection:
        return connection.sql(
            f"WITH result AS ({crosscheck.build_query(query_name)}) {select}"
        ).fetchall()


def assert_matches_sql(actual: DataFrame, staging_dir: str, query_name: str) -> None:
    """Assert that a DataFrame's columns, types and rows match the named cross-check query."""
    with connect_duckdb(staging_dir) as connection:
        result = connection.sql(crosscheck.build_query(query_name))
        spark_types = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in result.types)
        ]
        expected_dtypes = list(zip(result.columns, spark_types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual, result.fetchall())
