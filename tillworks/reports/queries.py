"""Predefined reports over the existing warehouse of a sales dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import history, standard, tables
from tillworks.sources.dataset import REPORTING_DAY, read_deliveries
from tillworks.warehouse.model import read_star_schema


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by all-time sales."""
    return standard.top_customers(read_star_schema(spark, data_dir))


def region_sales_last_days(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return sales per region over the last 30 days, highest first."""
    return standard.region_sales_last_days(read_star_schema(spark, data_dir), as_of)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and month-over-month growth."""
    return standard.month_over_month(read_star_schema(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction IDs that were delivered more than once."""
    return standard.duplicate_transactions(read_deliveries(spark, data_dir))


def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return customers with no purchases in the last 90 days."""
    return standard.inactive_customers(read_star_schema(spark, data_dir), as_of)


def period_total(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 9
) -> DataFrame:
    """Return total sales for one month."""
    return standard.period_total(read_star_schema(spark, data_dir), year, month)


def top_customers_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales per region and month."""
    return history.top_customers_by_region_month(read_star_schema(spark, data_dir))


def product_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and month-over-month growth per product."""
    return history.product_month_over_month(read_star_schema(spark, data_dir))


def region_trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's trailing 30-day sales for every date in the date dimension."""
    return history.region_trailing_sales(read_star_schema(spark, data_dir))


def inactive_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, lapsed and never-purchased customers at each month end."""
    return history.inactive_customers_by_month(read_star_schema(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month, region and payment method, with all subtotals."""
    return tables.sales_subtotals(read_star_schema(spark, data_dir))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by sales, with their cumulative share."""
    return tables.product_sales_ranking(read_star_schema(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase totals, first and last dates, and most frequent region."""
    return tables.customer_summary(read_star_schema(spark, data_dir))
