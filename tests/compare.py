"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Disable AQE coalescing so small inputs use all shuffle partitions, as large ones would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Apply settings to the test session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def sql_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame, DuckDB relation or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = zip(
            *[column.to_pylist() for column in result.toArrow().columns], strict=True
        )
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that both results have the same rows, including duplicates, within float tolerance."""
    if hasattr(expected, "columns"):
        assert actual.columns == expected.columns
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
