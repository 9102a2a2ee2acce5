"""Helpers for comparing DataFrames with each other and with DuckDB query results over the same exports."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetgauge.sources.schemas import EXPORT_SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each export table in the directory."""
    connection = duckdb.connect()
    for table in EXPORT_SCHEMAS:
        path = Path(export_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that tolerates nulls and floating-point error."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                f"{value + 0.0:.6e}" if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, export_dir: str) -> int:
    """Assert that a DataFrame's columns, types and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(export_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. After the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_max_row_metric(df: DataFrame, metric: str) -> int:
    """Return the maximum of a row metric, such as ``numOutputRows``, over the plan nodes of a collected DataFrame."""
    max_value = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains(metric):
            max_value = max(max_value, node.longMetric(metric).value())
        children = node.children()
        stack += (
            [node.plan()]
            if node.nodeName().endswith("Stage")
            else map(children.apply, range(children.size()))
        )
    return max_value
