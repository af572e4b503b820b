"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.text import filled
from tillworks.schemas import ID_COLUMNS, MONEY
from tillworks.warehouse.model import Star

# HyperLogLog with 2**15 registers has a standard error of 0.6%.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8_192
# A frequent-items sketch has a count error of at most 3.5 * total rows / tracked items.
_TRACKED_PER_HOT_ID = 40


def estimate_active_customers(star: Star) -> DataFrame:
    """Estimate distinct customers per month and region. A null region marks the monthly total.

    Monthly totals use the union of the regional sketches to avoid double counting.
    """
    month_keys = ["year", "month"]
    month_region_keys = ["year", "month", "region_id"]
    return (
        star.facts("region", "date")
        .groupBy(*month_region_keys)
        .agg(
            count("*").alias("facts"),
            hll_sketch_agg("customer_key", _HLL_BITS).alias("seen"),
        )
        .groupingSets([month_region_keys, month_keys], *month_region_keys)
        .agg(
            F.sum("facts").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of transaction amounts per region.

    Amounts are sketched as integer cents, so every estimate is an amount that occurs in the data.
    """
    sketch = kll_sketch_agg_bigint(
        (col("transaction_amount") * 100).cast("long"), _KLL_SIZE
    )

    def estimate_percentile(percentile: int) -> Column:
        quantile = kll_sketch_get_quantile_bigint("amounts", lit(percentile / 100))
        amount = (quantile.cast("decimal(18, 0)") / 100).cast(MONEY)
        return struct(lit(percentile).alias("pct"), amount.alias("approx_amount"))

    return (
        star.fact_transactions.groupBy("region_key", _shard_id())
        .agg(count("*").alias("facts"), sketch.alias("amounts"))
        .join(star.dim_region, "region_key")
        .groupBy("region_id")
        .agg(
            F.sum("facts").alias("transaction_count"),
            kll_merge_agg_bigint("amounts", _KLL_SIZE).alias("amounts"),
        )
        .select(
            "region_id",
            "transaction_count",
            inline(array(*map(estimate_percentile, percentiles))),
        )
        .select("region_id", "pct", "transaction_count", "approx_amount")
    )


def estimate_id_cardinality(
    df: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the non-empty row count and approximate distinct count for each string column."""

    def build_sketch(name: str) -> Column:
        is_non_empty = col(name) != ""
        sketch = hll_sketch_agg(when(is_non_empty, xxhash64(name)), _HLL_BITS)
        return struct(count_if(is_non_empty).alias("rows"), sketch.alias("seen")).alias(
            name
        )

    def estimate_cardinality(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(f"{name}.rows"), lit(0)).alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg(f"{name}.seen")).alias("approx_distinct"),
        )

    sketches_df = df.groupBy(_shard_id()).agg(*map(build_sketch, columns))
    return sketches_df.agg(
        array(*map(estimate_cardinality, columns)).alias("all")
    ).select(inline("all"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = ID_COLUMNS, min_support: float = 0.01
) -> DataFrame:
    """Return the most frequent values in each string column with approximate row counts.

    Values with a relative frequency of at least ``min_support`` are always reported. Values below
    half that threshold are never reported.
    """
    top_k = int(2 / min_support)
    max_tracked = int(_TRACKED_PER_HOT_ID / min_support)

    def build_sketch(name: str) -> Column:
        value = filled(col(name))
        return call_function("approx_top_k_accumulate", value, lit(max_tracked)).alias(
            name
        )

    def build_top_k_expr(name: str) -> str:
        return f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k}) AS {name}"

    return (
        df.groupBy(_shard_id())
        .agg(count("*").alias("all_rows"), *map(build_sketch, columns))
        .groupBy(lit("all shards"))
        .agg(
            F.sum("all_rows").alias("all_rows"),
            *map(expr, map(build_top_k_expr, columns)),
        )
        .unpivot("all_rows", list(columns), "column_name", "frequent")
        .select(
            "column_name",
            "all_rows",
            inline("frequent").alias("id_value", "approx_rows"),
        )
        .filter(
            isnotnull("id_value")
            & (col("approx_rows") >= col("all_rows") * min_support * 0.75)
        )
        .drop("all_rows")
    )


def _shard_id() -> Column:
    """Return a shard id for two-stage aggregation, so no task merges every partition's sketch."""
    return pmod(spark_partition_id(), 256).alias("shard")
