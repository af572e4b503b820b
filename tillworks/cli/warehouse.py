"""CLI commands for warehouse loading, reporting and validation."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillworks.cli.display import (
    MAX_DISPLAY_ROWS,
    sort_by_write_order,
    show,
    show_checks,
)
from tillworks.operators.expectations import MetricValue, read_sql_checks
from tillworks.warehouse.acceptance import compute_source_metrics, run_checks
from tillworks.warehouse.load import full_refresh
from tillworks.warehouse.merge import insert_facts, merge_facts
from tillworks.warehouse.model import FACT_TABLE, SCHEMAS
from tillworks.warehouse.reporting import write_reports
from tillworks.warehouse.staging import StagingLoader
from tillworks.warehouse.store import STAGING_TABLE, Warehouse
from tillworks.warehouse.tracing import trace_transaction


def warehouse_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    intake: StagingLoader = StagingLoader(),
) -> None:
    """Run a full refresh of the staging, dimension and fact tables from CSV files."""
    show("Stored rows", full_refresh(Warehouse(spark, warehouse), source, intake))


def warehouse_merge(
    spark: SparkSession,
    source: str,
    warehouse: str,
    intake: StagingLoader = StagingLoader(),
) -> None:
    """Upsert CSV records by transaction ID, preserving existing surrogate keys."""
    target = Warehouse(spark, warehouse)
    target.replace({STAGING_TABLE: intake.rows_of_files(target, source)})
    actions_df = merge_facts(target, target.read(STAGING_TABLE))
    show("Facts written", actions_df.groupBy("merge_action").count())


def warehouse_insert(
    spark: SparkSession, pending: str, warehouse: str, load: str = "load"
) -> None:
    """Insert facts that already have keys, and quarantine those that violate a constraint."""
    pending_df = spark.read.schema(SCHEMAS[FACT_TABLE]).parquet(pending)
    validated_df = insert_facts(Warehouse(spark, warehouse), pending_df, load)
    show("Pending rows by violation", validated_df.groupBy("violation").count())


def warehouse_report(
    spark: SparkSession,
    warehouse: str,
    source: str | None = None,
    as_of: date | None = None,
    rows: int = MAX_DISPLAY_ROWS,
    intake: StagingLoader = StagingLoader(),
) -> None:
    """Write and show the five standard reports, after a full refresh if a source is given."""
    if source:
        warehouse_load(spark, source, warehouse, intake)
    for name, report_df in write_reports(Warehouse(spark, warehouse), as_of).items():
        show(name, sort_by_write_order(report_df), rows)


def warehouse_check(
    spark: SparkSession,
    source: str,
    warehouse: str,
    as_of: date | None = None,
    expect: Sequence[tuple[str, MetricValue]] = (),
    checks: Path | None = None,
    intake: StagingLoader = StagingLoader(),
) -> int:
    """Load the warehouse, run acceptance and custom checks, and exit nonzero if any fail."""
    as_of = as_of or date.today()
    target = Warehouse(spark, warehouse)
    custom_checks = read_sql_checks(spark, checks) if checks else []
    warehouse_load(spark, source, warehouse, intake)
    expected_metrics = compute_source_metrics(target.read(STAGING_TABLE), as_of) | dict(
        expect
    )
    return show_checks(run_checks(target, expected_metrics, as_of, custom_checks))


def warehouse_trace(
    spark: SparkSession, warehouse: str, transaction_id: str, times: int | None = None
) -> int:
    """Show a transaction's staged versions and row count; exit nonzero on an unexpected count."""
    versions_df = trace_transaction(
        Warehouse(spark, warehouse).read(STAGING_TABLE), transaction_id
    )
    staged_count = versions_df.groupBy().sum("staged_rows").first()[0] or 0
    show(f"{transaction_id} is staged {staged_count} times", versions_df)
    return 0 if times in (None, staged_count) else 1


COMMANDS = (
    warehouse_load,
    warehouse_merge,
    warehouse_insert,
    warehouse_report,
    warehouse_check,
    warehouse_trace,
)
