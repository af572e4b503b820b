"""Helpers for comparing DataFrames with expected rows and DuckDB reference results."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically by value, with nulls and NaN first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against a dataset and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match a DuckDB query, including order if it ends in ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        type_names = (str(dtype).lower() for dtype in relation.types)
        expected_dtypes = list(
            zip(
                relation.columns,
                (_SPARK_TYPE_NAMES.get(name, name) for name in type_names),
            )
        )
        expected = relation.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"

    actual = [
        tuple(map(_strip_timezone, row.values())) for row in df.toArrow().to_pylist()
    ]
    if not re.search(r"\nORDER BY .*\n?\Z", sql):
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def _strip_timezone(value: Any) -> Any:
    """Drop the timezone from Arrow's UTC timestamps to match DuckDB's naive UTC timestamps."""
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _values_equal(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-15)
    return found == wanted
