"""Test helpers to compare results with each other or with SQL definitions, and list data files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from martwright.sql_definitions import definition, has_definition

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if not has_definition(path.stem):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows as dicts."""
    with connect(data_dir) as connection:
        result = connection.sql(definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a DataFrame into a dict that maps ``key_col`` to ``value_col``."""
    return dict(rows_of(df.select(key_col, value_col)))


def list_data_files(folder: object) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return {path for path in Path(str(folder)).rglob("*.parquet") if path.is_file()}


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert equal rows in any order, with a tolerance for doubles as summation order can vary."""
    actual_rows = sorted(rows_of(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else rows_of(expected), key=_sort_key
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL definition ``name``."""
    with connect(data_dir) as connection:
        result = connection.sql(definition(name))
        expected_dtypes = [
            (n, SPARK_TYPES[str(t)]) for n, t in zip(result.columns, result.types)
        ]
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_same_rows(actual, result.fetchall())
