"""The standard reports, computed across all months, days, regions or products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from tillworks.reports.standard import (
    GROWTH_PERCENT,
    INACTIVE_DAYS,
    RECENT_DAYS,
    TOP_CUSTOMERS,
)
from tillworks.schemas import MONEY_TOTAL
from tillworks.warehouse.model import Star, aggregate_daily_facts


def total_sales(amount_col: str = "total_sales") -> Column:
    """Return the exact sum of amounts or subtotals, cast to the type that all reports use."""
    return F.sum(amount_col).cast(MONEY_TOTAL).alias("total_sales")


def region_daily_sales(star: Star) -> DataFrame:
    """Return the transaction count and sales per ``region_id`` and ``sale_date`` with facts."""
    return (
        aggregate_daily_facts(star.fact_transactions)
        .join(star.dim_date, "date_key")
        .join(star.dim_region, "region_key")
        .groupBy("region_id", col("full_date").alias("sale_date"))
        .agg(F.sum("transaction_count").alias("transaction_count"), total_sales())
    )


def top_customers_by_region_month(star: Star, size: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``size`` customers by sales per region and month, breaking ties by lowest ID.

    Spark applies the limit in each task before the window's shuffle, so a large region sends no
    more rows to its window than a small one.
    """
    star = star.one_key_per("customer")
    group_cols = ("region_id", "year", "month")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_sales"), "customer_id"
    )
    return (
        star.facts("region", "date")
        .groupBy(*group_cols, "customer_key")
        .agg(total_sales("transaction_amount"))
        .join(star.dim_customer, "customer_key")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= size)
        .select(*group_cols, "sales_rank", "customer_id", "total_sales")
    )


def product_month_over_month(star: Star) -> DataFrame:
    """Return each product's monthly sales and growth over its previous month with transactions."""
    star = star.one_key_per("product")
    product_window = Window.partitionBy("product_key").orderBy("year", "month")
    previous_sales = (
        lag("total_sales").over(product_window).alias("previous_month_sales")
    )
    return (
        star.facts("date")
        .groupBy("product_key", "year", "month")
        .agg(total_sales("transaction_amount"))
        .join(star.dim_product, "product_key")
        .select("product_id", "year", "month", "total_sales", previous_sales)
        .withColumn("mom_growth_percentage", expr(GROWTH_PERCENT))
    )


def region_trailing_sales(star: Star, days: int = RECENT_DAYS) -> DataFrame:
    """Return each region's trailing transaction count and sales for every date in ``dim_date``.

    Each period covers the date itself and the preceding ``days`` days. Daily totals are exploded
    to every date whose period includes them, which avoids a range join.
    """
    as_of_dates = explode(sequence("sale_date", date_add("sale_date", days)))
    return (
        region_daily_sales(star)
        .withColumn("as_of", as_of_dates)
        .join(
            star.dim_date.select(col("full_date").alias("as_of")), "as_of", "left_semi"
        )
        .groupBy("as_of", "region_id")
        .agg(F.sum("transaction_count").alias("transaction_count"), total_sales())
    )


def inactive_customers_by_month(star: Star, days: int = INACTIVE_DAYS) -> DataFrame:
    """Count active, lapsed and never-purchased customers at the end of each month in ``dim_date``.

    To avoid cross joining customers with months, each customer contributes only their state
    transitions, and a running sum by month converts those into counts.
    """
    customer_window = Window.partitionBy("customer_key").orderBy("month_end")
    lapse_month_end = last_day(date_add("last_purchase", days + 1))
    active_periods_df = (
        star.facts("date")
        .groupBy("customer_key", last_day("full_date").alias("month_end"))
        .agg(F.max("full_date").alias("last_purchase"))
        .join(star.dim_customer.select("customer_key"), "customer_key")
        .select(
            "month_end",
            least(lapse_month_end, lead("month_end").over(customer_window)).alias(
                "spell_end"
            ),
            lag("month_end")
            .over(customer_window)
            .isNull()
            .cast("int")
            .alias("is_first"),
        )
    )
    transitions_df = active_periods_df.selectExpr(
        "stack(2, month_end, 1, is_first, spell_end, -1, 0) AS (as_of, active, buyers)"
    )
    month_ends_df = star.dim_date.selectExpr(
        "last_day(full_date) AS as_of", "true AS is_known"
    )
    active_count, buyer_count = (
        coalesce(F.sum(F.sum(name)).over(Window.orderBy("as_of")), lit(0))
        for name in ("active", "buyers")
    )
    customer_count = star.dim_customer.agg(count("*")).scalar()
    return (
        transitions_df.unionByName(month_ends_df, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            active_count.alias("active"),
            buyer_count.alias("buyers"),
            F.max("is_known").alias("is_known"),
        )
        .filter("is_known")
        .select(
            "as_of",
            col("active").alias("active_customers"),
            (col("buyers") - col("active")).alias("lapsed_customers"),
            (customer_count - col("buyers")).alias("never_bought"),
        )
    )
