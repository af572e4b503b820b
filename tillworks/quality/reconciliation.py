"""Reconciliation of sales across the lake, the warehouse and the streaming feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from tillworks.lake.rules import (
    LAKE_RULES,
    SALE_DATE_COLUMN,
    DEDUP_ORDER,
    get_valid_sales,
    deduplicate_sales,
)
from tillworks.lake.screening import sales_in, screen_events
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.plans.execution import with_pushdown_barrier
from tillworks.warehouse.rules import WAREHOUSE_RULES, winning_rows

_WIDE_MONEY = "decimal(38, 2)"


def rule_disagreements(deliveries_df: DataFrame) -> DataFrame:
    """Return rows valid for only the lake or only the warehouse, as named in ``accepted_by``."""
    flagged_df = deliveries_df.withColumns(
        {"in_lake": LAKE_RULES.accepts(), "in_warehouse": WAREHOUSE_RULES.accepts()}
    )
    accepted_by = expr(
        "CASE WHEN in_lake != in_warehouse THEN if(in_lake, 'lake', 'warehouse') END"
    )
    mismatched_df = with_pushdown_barrier(
        flagged_df, "accepted_by", accepted_by
    ).filter("accepted_by IS NOT NULL")
    return mismatched_df.select(*deliveries_df.columns, "accepted_by")


def reconcile_lake_and_warehouse(deliveries_df: DataFrame) -> DataFrame:
    """Compare transaction counts and sales per region and day under lake and warehouse rules."""

    def aggregate_daily(
        sales_df: DataFrame, date_col: str, amount_col: str, side: str
    ) -> DataFrame:
        metrics = struct(
            count("*").alias("count"),
            F.sum(amount_col).cast(_WIDE_MONEY).alias("sales"),
        )
        return sales_df.groupBy("region_id", col(date_col).alias("sale_date")).agg(
            metrics.alias(side)
        )

    lake_df = aggregate_daily(
        deduplicate_sales(get_valid_sales(deliveries_df)),
        SALE_DATE_COLUMN,
        "exact_amount",
        "lake",
    )
    warehouse_df = aggregate_daily(
        winning_rows(deliveries_df), "full_date", "transaction_amount", "warehouse"
    )
    difference = expr("coalesce(lake.sales, 0) - coalesce(warehouse.sales, 0)").cast(
        _WIDE_MONEY
    )
    return lake_df.join(warehouse_df, ["region_id", "sale_date"], "full").select(
        "region_id",
        "sale_date",
        *(
            col(f"{side}.{metric}").alias(f"{side}_{metric}")
            for metric in ("count", "sales")
            for side in ("lake", "warehouse")
        ),
        difference.alias("sales_difference"),
        _match_status("lake", "warehouse"),
    )


def reconcile_batch_and_stream(
    deliveries_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Compare each transaction's deduplicated batch record with its first valid stream event."""
    comparison_struct = struct(
        *(name for name in DEDUP_ORDER if name != "transaction_amount")
    )

    def project_side(sales_df: DataFrame, side: str) -> DataFrame:
        amount = col("transaction_amount").alias(f"{side}_amount")
        return sales_df.select("transaction_id", comparison_struct.alias(side), amount)

    events_df = sales_in(screen_events(feed_df), "position").drop("source_file")
    first_events_df = deduplicate_by_key(events_df, "transaction_id", ["position"])
    return (
        project_side(deduplicate_sales(get_valid_sales(deliveries_df)), "batch")
        .join(project_side(first_events_df, "stream"), "transaction_id", "full")
        .select(
            "transaction_id",
            _match_status("batch", "stream"),
            "batch_amount",
            "stream_amount",
        )
    )


def _match_status(left: str, right: str) -> Column:
    """Return the match status of two struct columns after a full outer join."""
    return (
        when(isnull(right), f"{left}_only")
        .when(isnull(left), f"{right}_only")
        .when(col(left) == col(right), "match")
        .otherwise("differs")
        .alias("status")
    )
