"""Helpers for order-insensitive comparison of rows, with each other and with DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from regulars.definitions import prepend_shared_ctes
from tests.samples import SCHEMAS

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with every input table."""
    conn = duckdb.connect(config={"threads": 2})
    optional_tables = (
        ["documents"] if Path(data_dir, "documents.parquet").exists() else []
    )
    for table in [*SCHEMAS, *optional_tables]:
        path = Path(data_dir, f"{table}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE TABLE {table} AS FROM read_parquet('{source}')")
    return conn


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def run_query_with_shared_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with the shared CTEs prepended and return its rows."""
    return run_query(data_dir, prepend_shared_ctes(sql))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that `actual` has the same schema and rows as the query. Return the row count."""
    conn = connect(data_dir)
    expected_schema = [row[:2] for row in conn.execute(f"DESCRIBE {sql}").fetchall()]
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ] == expected_schema
    expected = conn.execute(sql).fetchall()
    assert_same_rows(actual, expected)
    return len(expected)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_order)


def _order(row: Sequence) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [(1, 0) if math.isnan(value) else (0, value) for value in floats]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
