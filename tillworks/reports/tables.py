"""Wide reporting tables for dashboards and data science."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    min_by,
    struct,
    substring,
    trunc,
    try_divide,
    when,
)

from tillworks.operators.numbering import number_rows, running_sum
from tillworks.reports.history import total_sales
from tillworks.warehouse.model import Star

_CUBE_COLUMNS = ("sales_month", "region_id", "payment_method")


def sales_subtotals(star: Star) -> DataFrame:
    """Return sales by month, region and payment method with all subtotals; null means "all".

    A cube with a distinct count would shuffle every purchase eight times. Instead, each customer
    is counted in only one of their cube cells per subtotal. This makes the customer count an
    additive measure, so only the cell aggregates are expanded into the eight grouping sets.
    """
    purchases_df = (
        star.facts("region", "date")
        .withColumn("sales_month", trunc("full_date", "month"))
        .groupBy(*_CUBE_COLUMNS, "customer_key")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            total_sales("transaction_amount"),
        )
    )
    flags = _customer_first_cell_flags()
    flag_names = {
        grouping_set: "_".join(("customers", *grouping_set)) for grouping_set in flags
    }
    sum_exprs = [
        F.sum(name).alias(name) for name in ("transaction_count", "total_quantity")
    ]

    def build_subtotal(grouping_set: tuple[str, ...]) -> Column:
        dimensions = (
            when(lit(name in grouping_set), col(name)).alias(name)
            for name in _CUBE_COLUMNS
        )
        return struct(
            *dimensions, count_if(flag_names[grouping_set]).alias("customers")
        )

    return (
        purchases_df.withColumns(
            {flag_names[grouping_set]: flags[grouping_set] for grouping_set in flags}
        )
        .groupBy(*_CUBE_COLUMNS)
        .agg(
            *sum_exprs,
            total_sales(),
            array(*map(build_subtotal, flags)).alias("subtotals"),
        )
        .select(
            inline("subtotals"), "transaction_count", "total_quantity", "total_sales"
        )
        .groupBy(*_CUBE_COLUMNS)
        .agg(*sum_exprs, total_sales(), F.sum("customers").alias("customer_count"))
        .withColumn("sales_month", substring(col("sales_month").cast("string"), 1, 7))
    )


def _customer_first_cell_flags() -> dict[tuple[str, ...], Column]:
    """Return a flag per grouping set that marks a customer's first cube cell in each group.

    Every grouping set is a prefix of a rotation of the three columns, so three sorts suffice. Each
    window partition holds a customer's aggregated cells rather than individual purchases.
    """
    flags = {_CUBE_COLUMNS: lit(True)}
    for start in range(len(_CUBE_COLUMNS)):
        sort_cols = _CUBE_COLUMNS[start:] + _CUBE_COLUMNS[:start]
        customer_window = Window.partitionBy("customer_key").orderBy(*sort_cols)
        for grouping_set in (sort_cols[:length] for length in range(len(sort_cols))):
            group_key = struct("customer_key", *grouping_set)
            flags[grouping_set] = (
                ~lag(group_key).over(customer_window).eqNullSafe(group_key)
            )
    return flags


def product_sales_ranking(star: Star) -> DataFrame:
    """Return all products ranked by descending sales, with their cumulative share of sales."""
    product_totals_df = star.fact_transactions.groupBy("product_key").agg(
        F.sum("quantity").alias("total_quantity"), total_sales("transaction_amount")
    )
    products_df = (
        star.dim_product.join(product_totals_df, "product_key", "left")
        .groupBy("product_id")
        .agg(F.sum("total_quantity").alias("total_quantity"), total_sales())
        .select(
            "product_id",
            _coalesce_zero("total_quantity"),
            _coalesce_zero("total_sales"),
        )
    )
    ranked_df = number_rows(
        products_df, [desc("total_sales"), "product_id"], "sales_rank"
    )
    grand_total = ranked_df.agg(F.sum("total_sales").cast("double")).scalar()
    return running_sum(ranked_df, "sales_rank", "total_sales", "sales_so_far").select(
        *ranked_df.columns,
        try_divide(col("sales_so_far").cast("double"), grand_total).alias(
            "cumulative_share"
        ),
    )


def customer_summary(star: Star) -> DataFrame:
    """Return one summary row per customer.

    Each row has transaction and distinct product counts, total sales, first and last purchase
    dates, and the most frequent region.
    """
    star = star.one_key_per("customer")
    facts_df = star.facts("date", "region")
    product_counts_df = facts_df.groupBy("customer_key").agg(
        count_distinct("product_key").alias("product_count")
    )
    customer_region_df = facts_df.groupBy("customer_key", "region_id").agg(
        count("*").alias("purchases"),
        total_sales("transaction_amount"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )
    customer_totals_df = customer_region_df.groupBy("customer_key").agg(
        F.sum("purchases").alias("transaction_count"),
        total_sales(),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        min_by("region_id", struct(-col("purchases"), "region_id")).alias(
            "usual_region_id"
        ),
    )
    return (
        star.dim_customer.join(customer_totals_df, "customer_key", "left")
        .join(product_counts_df, "customer_key", "left")
        .select(
            "customer_id",
            *map(_coalesce_zero, ("transaction_count", "product_count", "total_sales")),
            "first_date",
            "last_date",
            "usual_region_id",
        )
    )


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0)).alias(name)
