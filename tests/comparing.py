"""Test helpers for evaluating column functions and comparing results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from titlemart.operators.sets import create_literal_df


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Sequence, data_type: str = "string"
):
    """Apply a column function to each value and return the results in input order."""
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.coalesce(1).select(function("value")).collect()]


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
    finally:
        connection.close()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the reference query on the columns the query returns."""
    columns, expected = run_reference_sql(sql, data_dir)
    assert [name for name in result_df.columns if name in columns] == columns
    assert_same_rows(result_df.select(*columns).collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        sorted(map(_to_nested_tuples, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row!r:.1500}\nexpected {expected_row!r:.1500}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
