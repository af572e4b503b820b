"""Compact the small files that incremental runs create in the processed zone."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_distinct,
    expr,
    input_file_name,
    lit,
)

from tillworks.functions.numbers import round_to_cents
from tillworks.lake.rules import DATE_PARTITION_FIELDS, SALE_DATE_COLUMN, sales_measures
from tillworks.lake.zones import Lake
from tillworks.operators.numbering import number_rows
from tillworks.plans.execution import materialize
from tillworks.sources.parquet_table import Partition

ROWS_PER_FILE = 1_000_000


def get_partition_stats(lake: Lake) -> DataFrame:
    """Return the data file count (``files``) and ``sales_measures`` for each date partition."""
    return (
        lake.processed.read_or_empty()
        .withColumn("file", input_file_name())
        .groupBy(SALE_DATE_COLUMN, *DATE_PARTITION_FIELDS)
        .agg(count_distinct("file").alias("files"), *sales_measures())
    )


def compact(
    lake: Lake, rows_per_file: int = ROWS_PER_FILE, sizes_df: DataFrame | None = None
) -> set[Partition]:
    """Rewrite fragmented date partitions into the minimum number of files, and return them.

    Each file is written by its own task regardless of partition size, and rows are unchanged.
    Pass a fresh ``recover_and_get_partition_sizes`` result as ``sizes_df`` to avoid an extra scan.
    """
    table = lake.processed
    sizes_df = recover_and_get_partition_sizes(lake) if sizes_df is None else sizes_df
    target_file_count = ceil(col("transaction_count") / rows_per_file)
    fragmented_df = sizes_df.filter(col("files") > target_file_count)
    partitions = table.partitions_of(fragmented_df)
    if not partitions:
        return partitions
    sales_df = table.read_partitions(partitions)
    needs_split = table.is_in(
        table.partitions_of(fragmented_df.filter(target_file_count > 1))
    )
    repartitioned_df = (
        sales_df.filter(~needs_split)
        .withColumn("file_number", lit(0))
        .unionByName(_with_file_numbers(sales_df.filter(needs_split), rows_per_file))
        .repartition(SALE_DATE_COLUMN, "file_number")
    )
    output_table = replace(
        table, sort_by=("transaction_id",), gather=False, rows_per_file=rows_per_file
    )
    # IDs never move between partitions, so the journal's key index needs no update.
    return replace(lake.journal, table=output_table, key=None).commit(
        repartitioned_df, replacing=partitions
    )


def recover_and_get_partition_sizes(lake: Lake) -> DataFrame:
    """Complete any interrupted commit, then count ``files`` and transactions per partition."""
    lake.recover()
    return materialize(
        get_partition_stats(lake).select(
            *DATE_PARTITION_FIELDS, "files", "transaction_count"
        )
    )


def _with_file_numbers(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Assign a zero-based ``file_number`` to each chunk of ``rows_per_file`` sorted IDs per date."""
    numbered_df = number_rows(df, [SALE_DATE_COLUMN, "transaction_id"], "number")
    # Safe to broadcast: there is only one row per date.
    offsets_df = broadcast(
        numbered_df.groupBy(SALE_DATE_COLUMN).agg(F.min("number").alias("first_number"))
    )
    file_number = expr(f"(number - first_number) div {rows_per_file} AS file_number")
    return numbered_df.join(offsets_df, SALE_DATE_COLUMN).select(
        *df.columns, file_number
    )


def compact_and_report(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Run ``compact`` and return each partition's before/after file counts and current totals."""
    sizes_df = recover_and_get_partition_sizes(lake)
    compact(lake, rows_per_file, sizes_df)
    before_df = sizes_df.selectExpr(*DATE_PARTITION_FIELDS, "files AS files_before")
    return before_df.join(
        get_partition_stats(lake), list(DATE_PARTITION_FIELDS)
    ).select(
        SALE_DATE_COLUMN,
        "files_before",
        col("files").alias("files_after"),
        "transaction_count",
        "total_quantity",
        round_to_cents(col("exact_sales")).alias("total_sales"),
    )
