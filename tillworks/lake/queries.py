"""Predefined queries over the delivered files of a sales dataset.

Queries that populate a zone create a lake in a work folder and return the data they wrote.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillworks import storage
from tillworks.lake import batch
from tillworks.lake.extract import IncrementalExtractor
from tillworks.lake.ingest import ingest_single_source_feed
from tillworks.lake.merge import merge_and_list_changes
from tillworks.lake.replay import Repair, replay_quarantine, tidy_spelling
from tillworks.lake.rules import (
    DATE_PARTITION_FIELDS,
    SALE_DATE_COLUMN,
    SALE_FIELDS,
    TOTALS_FIELDS,
    compute_daily_totals,
    get_valid_sales,
    deduplicate_sales,
)
from tillworks.plans.execution import with_pushdown_barrier
from tillworks.schemas import DELIVERED_ROWS
from tillworks.sources import csv_files
from tillworks.sources.dataset import (
    TRANSACTION_FEED,
    read_delivered_lines,
    read_deliveries,
    table_path,
)
from tillworks.sources.paged_api import extract_records
from tillworks.streaming.feeds import table_feed


def region_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid, deduplicated sales by day and region, in that order. Writes nothing."""
    sales = deduplicate_sales(get_valid_sales(read_deliveries(spark, data_dir)))
    return (
        compute_daily_totals(sales)
        .select(*TOTALS_FIELDS)
        .orderBy(SALE_DATE_COLUMN, "region_id")
    )


def lake_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that pass the lake's validation rules, before deduplication."""
    return get_valid_sales(read_deliveries(spark, data_dir)).select(*SALE_FIELDS)


def etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven summary counts of a batch run."""
    return batch.summarize(batch.aggregate_batch(read_deliveries(spark, data_dir)))


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with nulls after type casting, listing the affected ``null_columns``."""
    df = with_pushdown_barrier(
        read_deliveries(spark, data_dir), "null_columns", csv_files.null_columns()
    )
    return df.filter("null_columns != ''")


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, casting amount and quantity. Malformed numbers become null."""
    typed_columns = (
        column.alias(name) for name, column in csv_files.typed_fields().items()
    )
    raw_df = csv_files.split_lines(read_delivered_lines(spark, data_dir))
    return raw_df.select("source_file", *typed_columns)


def csv_header_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report missing and extra header columns per file; ``strict`` raises on an invalid header."""
    return csv_files.check_headers(read_delivered_lines(spark, data_dir), strict).drop(
        "data_rows"
    )


def _with_landing_date(changes: DataFrame) -> DataFrame:
    """Add ``ingestion_date``, the date on which the source system wrote each row."""
    return changes.withColumn("ingestion_date", to_date("changed_at"))
