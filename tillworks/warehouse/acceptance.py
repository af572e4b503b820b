"""Acceptance checks that compare a loaded warehouse's metrics with expected values."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    trunc,
    when,
)

from tillworks import storage
from tillworks.operators.expectations import Check, CheckRun, MetricValue, run_suite
from tillworks.plans.execution import materialize, run_concurrently, store
from tillworks.reports import standard
from tillworks.warehouse.model import DAILY_FACT_TABLE, FACT_TABLE
from tillworks.warehouse.reporting import build_standard_report
from tillworks.warehouse.rules import usable_id, winning_rows
from tillworks.warehouse.store import Warehouse


def run_checks(
    warehouse: Warehouse,
    expected: Mapping[str, MetricValue],
    as_of: date,
    custom_checks: Iterable[Check] = (),
) -> CheckRun:
    """Check the stored tables against ``expected`` metrics and save the results in the warehouse.

    Any ``custom_checks`` run in the same suite and can reference the tables by name in SQL.
    """
    metrics = _warehouse_metrics(warehouse, as_of)
    unknown = sorted(set(expected) - set(metrics))
    if unknown:
        raise ValueError(
            f"Unknown checks: {', '.join(unknown)}. Known: {', '.join(metrics)}"
        )
    warehouse.register_views()
    checks = (Check(name, metrics[name], expected[name]) for name in sorted(expected))
    run = run_suite(warehouse.spark, [*checks, *custom_checks])
    return run._replace(
        results=store(run.results, storage.join(warehouse.root, "checks"))
    )


def _warehouse_metrics(
    warehouse: Warehouse, as_of: date
) -> dict[str, Callable[[], MetricValue]]:
    """Return functions that compute each metric from the stored tables via the production reports.

    ``month_sales`` covers the last full month before ``as_of``.
    """

    def make_row_counter(report: str) -> Callable[[], int]:
        return lambda: build_standard_report(warehouse, report, as_of).count()

    def count_duplicate_fact_ids() -> int:
        return standard.duplicate_transactions(warehouse.read(FACT_TABLE)).count()

    def compute_month_sales() -> MetricValue:
        month = _last_full_month(as_of)
        return (
            standard.period_total(warehouse.star(), month.year, month.month)
            .first()
            .total_sales
        )

    return {
        "fact_rows": lambda: warehouse.read(FACT_TABLE).count(),
        "fact_duplicate_ids": count_duplicate_fact_ids,
        "staged_duplicate_ids": make_row_counter("duplicate_transactions"),
        "daily_rows": lambda: warehouse.read(DAILY_FACT_TABLE).count(),
        "month_sales": compute_month_sales,
        "top_customers": make_row_counter("top_customers"),
        "recent_regions": make_row_counter("region_sales_last_days"),
        "months": make_row_counter("month_over_month"),
        "inactive_customers": make_row_counter("inactive_customers"),
    }


def compute_source_metrics(raw_df: DataFrame, as_of: date) -> dict[str, MetricValue]:
    """Compute expected metrics from raw string rows, without using surrogate keys or reports."""
    columns = ("full_date", "region_id", "customer_id", "transaction_amount")
    sales = materialize(winning_rows(raw_df).select(*columns))
    id_counts = raw_df.filter("transaction_id != ''").groupBy("transaction_id").count()
    summaries = (
        _daily_metrics(sales, as_of),
        _customer_metrics(raw_df, sales, as_of),
        id_counts.selectExpr(
            "count_if(count > 1) AS staged_duplicate_ids", "0 AS fact_duplicate_ids"
        ),
    )
    rows = run_concurrently(
        raw_df.sparkSession, *(summary.first for summary in summaries)
    )
    return {name: value for row in rows for name, value in row.asDict().items()}


def _daily_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    month = trunc("full_date", "month")
    is_recent = col("full_date") >= as_of - timedelta(days=standard.RECENT_DAYS)
    daily_totals = sales.groupBy("full_date", "region_id").agg(
        count("*").alias("facts"), F.sum("transaction_amount").alias("sales")
    )
    return daily_totals.agg(
        coalesce(F.sum("facts"), lit(0)).alias("fact_rows"),
        count("*").alias("daily_rows"),
        F.sum(when(month == _last_full_month(as_of), col("sales"))).alias(
            "month_sales"
        ),
        count_distinct(when(is_recent, col("region_id"))).alias("recent_regions"),
        count_distinct(month).alias("months"),
    )


def _customer_metrics(raw_df: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    customer_ids = raw_df.select("customer_id").filter(
        usable_id(col("customer_id")).isNotNull()
    )
    is_active = col("last_purchase") >= as_of - timedelta(days=standard.INACTIVE_DAYS)
    return (
        customer_ids.unionByName(
            sales.select("customer_id", "full_date"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(F.max("full_date").alias("last_purchase"))
        .agg(
            least(count("last_purchase"), lit(standard.TOP_CUSTOMERS)).alias(
                "top_customers"
            ),
            (count("*") - count_if(is_active)).alias("inactive_customers"),
        )
    )


def _last_full_month(as_of: date) -> date:
    return (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
