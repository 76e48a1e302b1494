"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillback.sources.schemas import SCHEMAS
from tillback.sources.tables import table_path


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the exported tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def sort_rows(tuples) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the DuckDB query result and return the row count."""
    actual = df.toArrow()
    assert_tables_equal(actual, run_sql(sql, data_dir))
    return actual.num_rows


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Only doubles are compared approximately."""
    assert _schema_string(actual) == _schema_string(expected)
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if pa.float64() in actual.schema.types:
        assert sort_rows(actual_rows) == [
            tuple(map(_approx_if_float, row)) for row in sort_rows(expected_rows)
        ]
    else:
        actual_counts = Counter(map(repr, actual_rows))
        expected_counts = Counter(map(repr, expected_rows))
        extra = actual_counts - expected_counts
        missing = expected_counts - actual_counts
        assert not (
            extra or missing
        ), f"extra {sorted(extra)[:3]}, missing {sorted(missing)[:3]}"


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
