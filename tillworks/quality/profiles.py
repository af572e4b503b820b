"""Data quality profiles of deliveries, including the data that cleaning discards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unix_date,
)

from tillworks.functions.text import is_null_or_empty, join_matching_names
from tillworks.lake.rules import LAKE_RULES, SALE_DATE_COLUMN, get_valid_sales
from tillworks.operators.dedup import group_by_text, repeated_rows
from tillworks.schemas import TRANSACTION_COLUMNS


def column_quality(deliveries_df: DataFrame) -> DataFrame:
    """Count the values that are missing or fail the lake rules, per ingestion date and column."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_null_or_empty(col(name))).alias("missing_rows"),
            count(value).alias("good_rows"),
        )
        for name, value in LAKE_RULES.values.items()
    )
    return (
        deliveries_df.groupBy("ingestion_date")
        .agg(array(*column_stats).alias("columns"))
        .select("ingestion_date", inline("columns"))
        .withColumn("bad_rows", expr("total_rows - missing_rows - good_rows"))
        .drop("good_rows")
    )


def conflicting_duplicates(deliveries_df: DataFrame) -> DataFrame:
    """Return transaction IDs with conflicting raw string values, and the columns that differ.

    A column has multiple values if and only if its min and max differ, so the versions of an ID
    never need to be collected.
    """
    value_cols = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]
    keyed_df = (
        deliveries_df.filter("transaction_id != ''")
        .select(*TRANSACTION_COLUMNS)
        .fillna("", value_cols)
    )
    versions_df = (
        repeated_rows(keyed_df, "transaction_id").groupBy(*TRANSACTION_COLUMNS).count()
    )
    differing_cols = join_matching_names(
        {name: F.min(name) != F.max(name) for name in value_cols}
    )
    summary_df = group_by_text(versions_df, "transaction_id").agg(
        F.sum("count").alias("occurrence_count"),
        count("*").alias("version_count"),
        differing_cols.alias("differing_columns"),
    )
    return summary_df.filter("version_count > 1").drop("key_hash")


def lateness_distribution(deliveries_df: DataFrame) -> DataFrame:
    """Count transactions by the number of days between the sale and its first valid delivery.

    The unpartitioned window has one row per ``days_late`` value, so the date range bounds its size.
    """
    # Pack both dates into a long that sorts by ingestion then sale date, allowing hash aggregation.
    packed_dates = (
        unix_date("ingestion_date").cast("long") * 2**32
        + unix_date(SALE_DATE_COLUMN)
        + 2**31
    )
    sales_df = get_valid_sales(deliveries_df, "ingestion_date")
    first_arrivals_df = sales_df.groupBy("transaction_id").agg(
        F.min(packed_dates).alias("days")
    )
    days_late = shiftright("days", 32) - (pmod("days", 2**32) - 2**31)
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("transaction_count")
    return (
        first_arrivals_df.groupBy(days_late.cast("int").alias("days_late"))
        .agg(count("*").alias("transaction_count"))
        .withColumn(
            "cumulative_share", total.over(running_window) / total.over(full_window)
        )
    )


def find_resent_files(lines_df: DataFrame) -> DataFrame:
    """Find duplicate files, reporting the copy whose name sorts first as ``original_file``.

    Each file is fingerprinted by summing 96-bit digests of its numbered lines. The sum is
    order-independent, so no file has to be read by a single task.
    """
    digest = sha2(concat_ws(":", "line_no", "line_text"), 256)
    digest_halves = (conv(substring(digest, start, 12), 16, 10) for start in (1, 13))
    fingerprint = array(*(F.sum(half.cast("decimal(28, 0)")) for half in digest_halves))
    files_df = lines_df.groupBy("source_file").agg(
        count("*").alias("line_count"), fingerprint.alias("content")
    )
    files_by_content = files_df.groupBy("line_count", "content")
    originals_df = files_by_content.agg(F.min("source_file").alias("original_file"))
    return (
        files_df.join(originals_df, ["line_count", "content"])
        .filter("source_file != original_file")
        .select("source_file", "original_file", "line_count")
    )
