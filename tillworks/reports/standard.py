"""The standard reports, in SQL.

Facts are pre-aggregated by surrogate key before the dimensions are joined. The joins then process
few rows per key, so they are unaffected by fact table size or by customer or date skew.
"""

from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.warehouse.model import Star

TOP_CUSTOMERS = 10
RECENT_DAYS = 30
INACTIVE_DAYS = 90

# Decimal division rounds its result, and double rounding can be off by 0.01. The change is
# therefore first truncated to thousandths of a percent, which makes the division exact.
_CHANGE = "(total_sales - previous_month_sales) * 100000"
_BASE = "nullif(previous_month_sales, 0)"
GROWTH_PERCENT = (
    f"CAST(({_CHANGE} - {_CHANGE} % {_BASE}) / {_BASE} / 1000 AS DECIMAL(28, 2))"
)


def top_customers(star: Star, size: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``size`` customers by all-time sales, breaking ties by lowest ID."""
    return _run_sql(
        star,
        """
        WITH per_key AS (
            SELECT customer_key, sum(transaction_amount) AS sales
            FROM {fact_transactions} GROUP BY customer_key
        )
        SELECT customer_id, CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales
        FROM per_key JOIN {dim_customer} USING (customer_key)
        GROUP BY customer_id
        ORDER BY total_sales DESC, customer_id
        LIMIT :size
        """,
        size=size,
    )


def region_sales_last_days(
    star: Star, as_of: date | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Return sales per region since ``days`` before ``as_of`` (default: today), highest first."""
    return _run_sql(
        _filter_recent(star, as_of, days),
        """
        WITH per_day AS (
            SELECT date_key, region_key, sum(transaction_amount) AS sales
            FROM {fact_transactions} GROUP BY date_key, region_key
        )
        SELECT region_id, CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales
        FROM per_day JOIN {dim_date} USING (date_key) JOIN {dim_region} USING (region_key)
        GROUP BY region_id
        ORDER BY total_sales DESC, region_id
        """,
    )


def month_over_month(star: Star) -> DataFrame:
    """Return monthly sales and percentage growth over the previous month with transactions.

    The unpartitioned window holds only one row per calendar month.
    """
    return _run_sql(
        star,
        f"""
        WITH per_day AS (
            SELECT date_key, sum(transaction_amount) AS sales
            FROM {{fact_transactions}} GROUP BY date_key
        ),
        per_month AS (
            SELECT year, month, CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales
            FROM per_day JOIN {{dim_date}} USING (date_key) GROUP BY year, month
        )
        SELECT *, {GROWTH_PERCENT} AS mom_growth_percentage
        FROM (
            SELECT *, lag(total_sales) OVER (ORDER BY year, month) AS previous_month_sales
            FROM per_month
        )
        ORDER BY year, month
        """,
    )


def duplicate_transactions(df: DataFrame) -> DataFrame:
    """Return the duplicated ``transaction_id`` values in any DataFrame, most frequent first."""
    return df.sparkSession.sql(
        """
        SELECT transaction_id, count(*) AS occurrence_count
        FROM {rows}
        WHERE transaction_id != ''
        GROUP BY ALL
        HAVING occurrence_count > 1
        ORDER BY occurrence_count DESC, transaction_id
        """,
        rows=df,
    )


def inactive_customers(
    star: Star, as_of: date | None = None, days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return customers with no transactions since ``days`` before ``as_of`` (default: today)."""
    recent_star = _filter_recent(star, as_of, days)
    return _run_sql(
        recent_star._replace(fact_transactions=recent_star.facts("date")),
        """
        WITH active AS (SELECT DISTINCT customer_key FROM {fact_transactions})
        SELECT customer_id
        FROM {dim_customer} LEFT ANTI JOIN active USING (customer_key)
        ORDER BY customer_id
        """,
    )


def period_total(star: Star, year: int, month: int) -> DataFrame:
    """Return total sales for one calendar month; the total is null if it has no transactions."""
    return _run_sql(
        star.during((col("year") == year) & (col("month") == month)),
        """
        WITH per_day AS (
            SELECT date_key, sum(transaction_amount) AS sales
            FROM {fact_transactions} GROUP BY date_key
        )
        SELECT CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales
        FROM per_day JOIN {dim_date} USING (date_key)
        """,
    )


def _filter_recent(star: Star, as_of: date | None, days: int) -> Star:
    return star.during(
        col("full_date") >= (as_of or date.today()) - timedelta(days=days)
    )


def _run_sql(star: Star, query: str, **parameters: Any) -> DataFrame:
    return star.dim_date.sparkSession.sql(query, parameters, **star._asdict())
