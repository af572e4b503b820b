"""Predefined approximate aggregations and models over a sales dataset."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    anomalies,
    forecast,
    identity,
    inactivity,
    segments,
    sketches,
)
from tillworks.reports.history import region_daily_sales
from tillworks.reports.standard import INACTIVE_DAYS
from tillworks.sources.dataset import REPORTING_DAY, read_deliveries
from tillworks.warehouse.model import read_star_schema

# Training cutoffs leave a holdout period so that predictions can be evaluated on the reporting day.
LAST_DAY_BEFORE_FORECAST = REPORTING_DAY - timedelta(weeks=forecast.HORIZON_WEEKS)
INACTIVITY_CUTOFF = REPORTING_DAY - timedelta(days=INACTIVE_DAYS)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active customers, per region and overall."""
    return sketches.estimate_active_customers(read_star_schema(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of transaction amounts per region."""
    return sketches.estimate_amount_quantiles(read_star_schema(spark, data_dir))


def approx_staging_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transactions, customers, regions and products in a load."""
    return sketches.estimate_id_cardinality(read_deliveries(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder ids and other hot keys, which distort reports and cause data skew."""
    return sketches.find_heavy_hitters(read_deliveries(spark, data_dir))


def linked_customer_ids(
    spark: SparkSession, data_dir: str, shared_id: str = identity.WALK_IN_CUSTOMER_ID
) -> DataFrame:
    """Group customer ids that are linked by re-sent transactions."""
    return identity.resolve_customer_identities(
        read_deliveries(spark, data_dir), [shared_id]
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segments.segment_customers(read_star_schema(spark, data_dir), as_of)


def region_sales_forecast(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY_BEFORE_FORECAST
) -> DataFrame:
    """Return a four-week forecast of each region's daily sales alongside the actuals."""
    return forecast.backtest(read_star_schema(spark, data_dir), last_day)


def customer_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = INACTIVITY_CUTOFF
) -> DataFrame:
    """Return each customer's 90-day inactivity risk alongside the actual outcome."""
    return inactivity.score_inactivity_risk(read_star_schema(spark, data_dir), cutoff)


def region_day_anomalies(
    spark: SparkSession, data_dir: str, threshold: Decimal | int = 5
) -> DataFrame:
    """Return daily sales per region, flagging outliers from the region's median for the weekday."""
    return anomalies.flag_daily_anomalies(
        region_daily_sales(read_star_schema(spark, data_dir)), threshold
    )
