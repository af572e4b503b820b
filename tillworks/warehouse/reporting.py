"""Report generation after a warehouse load."""

from datetime import date

from pyspark.sql import DataFrame

from tillworks import storage
from tillworks.operators.frames import union_all
from tillworks.plans.execution import run_for_each, store
from tillworks.reports import standard
from tillworks.warehouse.store import STAGING_TABLE, Warehouse

# SQL expressions for each report's label, measure and growth columns in the summary.
_SUMMARY_COLUMNS = {
    "top_customers": ("customer_id", "total_sales", "NULL"),
    "region_sales_last_days": ("region_id", "total_sales", "NULL"),
    "month_over_month": (
        "format_string('%04d-%02d', year, month)",
        "total_sales",
        "mom_growth_percentage",
    ),
    "duplicate_transactions": ("transaction_id", "occurrence_count", "NULL"),
    "inactive_customers": ("customer_id", "NULL", "NULL"),
}
REPORTS = tuple(_SUMMARY_COLUMNS)


def build_standard_report(
    warehouse: Warehouse, name: str, as_of: date | None = None
) -> DataFrame:
    """Build one of ``REPORTS`` from the stored tables, with its own schema and sort order.

    The duplicates report reads from staging, since the fact table cannot contain duplicates.
    """
    if name == "duplicate_transactions":
        return standard.duplicate_transactions(warehouse.read(STAGING_TABLE))
    builders = {
        "top_customers": standard.top_customers,
        "region_sales_last_days": lambda star: standard.region_sales_last_days(
            star, as_of
        ),
        "month_over_month": standard.month_over_month,
        "inactive_customers": lambda star: standard.inactive_customers(star, as_of),
    }
    return builders[name](warehouse.star())


def write_reports(
    warehouse: Warehouse, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Write all ``REPORTS`` under ``reports/<name>`` and return the stored DataFrames.

    Reading a report's files in filename order preserves its sort order.
    """

    def write_report(name: str) -> DataFrame:
        path = storage.join(warehouse.root, "reports", name)
        return store(build_standard_report(warehouse, name, as_of), path)

    return run_for_each(warehouse.spark, REPORTS, write_report)


def summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the five reports into one table of ``report``, ``label``, ``measure`` and ``growth``."""
    return union_all(
        reports[name].selectExpr(
            f"'{name}' AS report",
            f"{label} AS label",
            f"CAST({measure} AS DECIMAL(28, 2)) AS measure",
            f"CAST({growth} AS DECIMAL(28, 2)) AS growth",
        )
        for name, (label, measure, growth) in _SUMMARY_COLUMNS.items()
    )
