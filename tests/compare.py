"""Helpers for comparing Spark results with expected results from DuckDB or plain Python."""

import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from dipwatch.sources.schemas import TABLE_SCHEMAS
from dipwatch.sql import expand_macros, load_sql


def run_sql(root: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables under ``root``, expanding shared ``$name`` macros."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(root, f"{table}.parquet")
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(expand_macros(statement)).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().simpleString()


def get_scanned_fields(plan: str) -> set[str]:
    """Return the names of all columns and nested fields read by the plan's scans."""
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows, including duplicates, and column order match. Ignore row order and allow float rounding."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert [(name, type(actual_row[name])) for name in actual_row] == [
            (name, type(expected_row[name])) for name in expected_row
        ]
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: Callable, root: str) -> None:
    """Assert that the result matches the query's reference SQL run against the tables under ``root``."""
    assert_same_rows(result, run_sql(root, load_sql(query)))


def _sort_key(row: Iterable) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
