"""Standalone batch job that aggregates CSV files into daily region totals in a single scan."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillworks import storage
from tillworks.lake.rules import (
    DATE_PARTITION_FIELDS,
    DAILY_TOTALS_SCHEMA,
    LAKE_RULES,
    SALE_DATE_COLUMN,
    DEDUP_ORDER,
    to_mergeable_totals,
    sale_columns,
    sales_measures,
)
from tillworks.operators.dedup import group_by_text
from tillworks.operators.validation import RuleProfile
from tillworks.plans.execution import materialize
from tillworks.sources.csv_files import null_columns, read_csv, read_with_header_check
from tillworks.sources.parquet_table import ParquetTable

_GROUP_BY_COLUMNS = (
    "typed_transaction_id",
    "typed_region_id",
    "typed_transaction_date",
)


class BatchResult(NamedTuple):
    """A run's persisted ``totals`` by date and region, and its single-row ``summary``."""

    totals: DataFrame
    summary: DataFrame


def run_batch_job(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    rules: RuleProfile = LAKE_RULES,
    multi_line: bool = False,
) -> BatchResult:
    """Overwrite ``output_path`` with the daily region totals of the CSV files at ``source_path``.

    The source is fully read before writing, so a file with an invalid header leaves the previous
    output intact. Raises ``FileExistsError`` instead of overwriting a directory that contains
    anything other than a previous output.
    """
    for existing_path in storage.glob(spark, storage.join(output_path, "[^._]*")):
        if not existing_path.rpartition("/")[2].startswith("year="):
            raise FileExistsError(
                f"Replacing {output_path} would remove {existing_path}"
            )
    raw_df = read_csv(spark, source_path, multi_line)
    aggregated_df = read_with_header_check(
        spark, source_path, lambda: materialize(aggregate_batch(raw_df, rules))
    )
    output_table = ParquetTable(
        spark,
        output_path,
        DAILY_TOTALS_SCHEMA,
        tuple(DATE_PARTITION_FIELDS),
        ("region_id",),
    )
    output_table.overwrite(
        to_mergeable_totals(aggregated_df.filter("region_id IS NOT NULL"))
    )
    return BatchResult(
        output_table.read().orderBy(SALE_DATE_COLUMN, "region_id"),
        summarize(aggregated_df),
    )


def aggregate_batch(raw_df: DataFrame, rules: RuleProfile = LAKE_RULES) -> DataFrame:
    """Aggregate deduplicated sales by region and date, with a count of input ``records``.

    Rejected rows are retained as a single group with a null region, so the totals and the run
    metrics can be computed in one pass.
    """
    is_valid = col("failed_columns") == ""
    validated_df = (
        rules.judge(raw_df)
        .withColumns({name: when(is_valid, col(name)) for name in _GROUP_BY_COLUMNS})
        .select(*sale_columns(), (~is_valid & (null_columns() != "")).alias("has_null"))
    )
    deduplicated_df = group_by_text(validated_df, "transaction_id").agg(
        F.min(struct(*DEDUP_ORDER)).alias("winner"),
        count("*").alias("records"),
        count_if("has_null").alias("null_records"),
    )
    count_exprs = (F.sum(name).alias(name) for name in ("records", "null_records"))
    return (
        deduplicated_df.select("winner.*", "records", "null_records")
        .groupBy("region_id", SALE_DATE_COLUMN)
        .agg(*sales_measures(), *count_exprs)
    )


def summarize(aggregated_df: DataFrame) -> DataFrame:
    """Compute run metrics from ``aggregate_batch`` output. Rejected plus valid equals input."""
    valid_filter = "FILTER (WHERE region_id IS NOT NULL)"
    return aggregated_df.selectExpr(
        "coalesce(sum(records), 0) AS input_records",
        "coalesce(sum(null_records), 0) AS null_records",
        "coalesce(sum(records) FILTER (WHERE region_id IS NULL), 0) AS rejected_records",
        f"coalesce(sum(records) {valid_filter}, 0) AS valid_records",
        f"coalesce(sum(records - transaction_count) {valid_filter}, 0) AS duplicates_removed",
        f"coalesce(sum(transaction_count) {valid_filter}, 0) AS final_records",
        "count(region_id) AS aggregated_records",
    )
