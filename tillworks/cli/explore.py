"""Commands for ad hoc queries and checks."""

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalogue import discover_queries
from tillworks.cli.display import (
    MAX_DISPLAY_ROWS,
    sort_by_write_order,
    show,
    show_checks,
)
from tillworks.lake.zones import Lake
from tillworks.operators.expectations import read_sql_checks, run_suite
from tillworks.sources.dataset import register_tables
from tillworks.warehouse.store import Warehouse

_COMMENT_LINE = re.compile(r"^\s*--.*$", re.MULTILINE)
_STATEMENT_END = re.compile(r";\s*$", re.MULTILINE)


def sql(
    spark: SparkSession,
    statement: str,
    lake: str | None = None,
    warehouse: str | None = None,
    output: str | None = None,
    rows: int = MAX_DISPLAY_ROWS,
) -> None:
    """Run a SQL statement with lake zones and warehouse tables registered as views."""
    _register_views(spark, lake, warehouse)
    show("Result", _save_if_requested(spark.sql(statement), output), rows)


def sql_script(
    spark: SparkSession,
    script: Path,
    lake: str | None = None,
    warehouse: str | None = None,
    rows: int = MAX_DISPLAY_ROWS,
) -> None:
    """Run a SQL script in which each statement is terminated by a semicolon at end of line."""
    _register_views(spark, lake, warehouse)
    text = _COMMENT_LINE.sub("", script.read_text(encoding="utf-8-sig"))
    for number, statement in enumerate(
        filter(str.strip, _STATEMENT_END.split(text)), 1
    ):
        show(f"Statement {number}", spark.sql(statement), rows)


def sql_check(
    spark: SparkSession,
    checks: Path,
    lake: str | None = None,
    warehouse: str | None = None,
    data: str | None = None,
) -> int:
    """Run custom SQL checks against stored tables, and fail on any mismatch or error."""
    _register_views(spark, lake, warehouse)
    if data:
        register_tables(spark, data)
    return show_checks(run_suite(spark, read_sql_checks(spark, checks)))


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    rows: int = MAX_DISPLAY_ROWS,
) -> None:
    """Run a predefined query against a sales dataset."""
    show(name, _save_if_requested(discover_queries()[name](spark, data), output), rows)


def _register_views(
    spark: SparkSession, lake: str | None, warehouse: str | None
) -> None:
    if lake:
        Lake(spark, lake).register_views()
    if warehouse:
        Warehouse(spark, warehouse).register_views()


def _save_if_requested(df: DataFrame, output: str | None) -> DataFrame:
    """Write ``df`` to the new directory ``output`` and read it back, or return ``df`` if unset."""
    if output is None:
        return df
    df.write.parquet(output)
    return sort_by_write_order(df.sparkSession.read.parquet(output))


COMMANDS = (sql, sql_script, sql_check, query)
