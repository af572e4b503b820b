"""Validation, deduplication and aggregation rules for sales in the lake."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tillworks.functions.dates import DATE_OPTIONAL_TIME_PATTERN, date_parts, to_day
from tillworks.functions.numbers import (
    DECIMAL_NUMBER,
    POSITIVE_DIGITS,
    exact_amount,
    is_below_limit,
    round_to_cents,
    to_int,
)
from tillworks.functions.text import filled, matches
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.validation import RuleProfile
from tillworks.schemas import (
    DATE,
    DOUBLE,
    EXACT_TOTAL,
    INT,
    LONG,
    PAYMENT_METHODS,
    TEXT,
    schema,
)

SALE_DATE_COLUMN = "transaction_date_normalized"
DATE_PARTITION_FIELDS = {"year": INT, "month": INT, "day": INT}
SALE_FIELDS = {
    "transaction_id": TEXT,
    "customer_id": TEXT,
    SALE_DATE_COLUMN: DATE,
    "transaction_amount": DOUBLE,
    "region_id": TEXT,
    "product_id": TEXT,
    "quantity": INT,
    "payment_method": TEXT,
}
TOTALS_FIELDS = {
    "region_id": TEXT,
    SALE_DATE_COLUMN: DATE,
    **DATE_PARTITION_FIELDS,
    "transaction_count": LONG,
    "total_quantity": LONG,
    "total_sales": DOUBLE,
}
DAILY_TOTALS_SCHEMA = schema(**TOTALS_FIELDS)
# Includes the unrounded sales amount so that totals can be updated incrementally.
MERGEABLE_TOTALS_SCHEMA = schema(**TOTALS_FIELDS, exact_sales=EXACT_TOTAL)

# Deduplication keeps the row that sorts first by these columns. Ordering by value rather than by
# arrival ensures that any sequence of incremental runs produces the same lake as one full run.
DEDUP_ORDER = (
    SALE_DATE_COLUMN,
    "transaction_amount",
    "exact_amount",
    "customer_id",
    "region_id",
    "product_id",
    "quantity",
    "payment_method",
)


def _parse_amount(text: Column) -> Column:
    amount = text.try_cast("double")
    is_in_range = (amount > 0) & is_below_limit(text, amount)
    return when(matches(text, DECIMAL_NUMBER) & is_in_range, amount)


def build_lake_rules(payment_methods: Sequence[str] = PAYMENT_METHODS) -> RuleProfile:
    """Build the lake's validation rules: lenient on formatting, but amounts must be positive."""
    return RuleProfile(
        {
            "transaction_id": filled,
            "customer_id": filled,
            "transaction_date": lambda text: to_day(text, DATE_OPTIONAL_TIME_PATTERN),
            "transaction_amount": _parse_amount,
            "region_id": filled,
            "product_id": filled,
            "quantity": lambda text: to_int(text, rf"\+?{POSITIVE_DIGITS}"),
            "payment_method": lambda text: when(text.isin(*payment_methods), text),
        }
    )


LAKE_RULES = build_lake_rules()


def sale_columns() -> list[Column]:
    """Return the typed sale columns and ``exact_amount`` for rows validated by a rule profile."""
    source_columns = {name: name for name in SALE_FIELDS} | {
        SALE_DATE_COLUMN: "transaction_date"
    }
    exact_column = exact_amount(
        col("transaction_amount"), col("typed_transaction_amount")
    )
    typed_columns = [
        expr(f"typed_{column} AS {name}") for name, column in source_columns.items()
    ]
    return [*typed_columns, exact_column.alias("exact_amount")]


def get_valid_sales(
    raw_df: DataFrame, *extra_columns: str, rules: RuleProfile = LAKE_RULES
) -> DataFrame:
    """Return the rows that pass ``rules`` as typed sales plus ``extra_columns``. Keeps duplicates."""
    return (
        rules.judge(raw_df)
        .filter("failed_columns = ''")
        .select(*sale_columns(), *extra_columns)
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep one row per transaction. Validate first, so an invalid row never replaces a valid one."""
    return deduplicate_by_key(sales, "transaction_id", DEDUP_ORDER)


def with_date_partitions(df: DataFrame) -> DataFrame:
    """Add the lake's year, month and day partition columns."""
    return df.withColumns(date_parts(col(SALE_DATE_COLUMN)))


def sales_measures() -> list[Column]:
    """Return the exact aggregate expressions for a group of deduplicated sales."""
    return [
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("exact_amount").alias("exact_sales"),
    ]


def to_mergeable_totals(aggregated_df: DataFrame) -> DataFrame:
    """Convert ``sales_measures`` per region and day to ``MERGEABLE_TOTALS_SCHEMA``."""
    rounded_df = aggregated_df.withColumn(
        "total_sales", round_to_cents(col("exact_sales"))
    )
    return with_date_partitions(rounded_df).select(*MERGEABLE_TOTALS_SCHEMA.names)


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the count, quantity and amount of deduplicated ``sales`` by region and day."""
    return to_mergeable_totals(
        sales.groupBy("region_id", SALE_DATE_COLUMN).agg(*sales_measures())
    )


def add_to_totals(totals: DataFrame, sales: DataFrame) -> DataFrame:
    """Merge new ``sales`` into ``totals``, matching ``compute_daily_totals`` over all the sales.

    A region and day whose sales have all been retracted is dropped.
    """
    per_sale_measures = {
        "transaction_count": lit(1),
        "total_quantity": col("quantity"),
        "exact_sales": col("exact_amount"),
    }
    increments_df = sales.withColumns(per_sale_measures)
    grouped = totals.unionByName(increments_df, allowMissingColumns=True).groupBy(
        "region_id", SALE_DATE_COLUMN
    )
    merged_df = grouped.agg(*(F.sum(name).alias(name) for name in per_sale_measures))
    return to_mergeable_totals(merged_df.filter("transaction_count > 0"))


def compute_retractions(sales: DataFrame) -> DataFrame:
    """Return the negated measures that retract each sale in ``add_to_totals``."""
    return sales.selectExpr(
        "region_id",
        SALE_DATE_COLUMN,
        "-1 AS transaction_count",
        "-quantity AS total_quantity",
        "-exact_amount AS exact_sales",
    )
