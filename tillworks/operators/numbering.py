"""Global row numbers and running sums without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillworks.plans.execution import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1`` as ``output_col``.

    ``order`` must have no ties. The sort range-partitions the rows, which are numbered within each
    partition and offset by the sizes of the preceding partitions. Only those sizes are collected.
    The sorted rows are materialized first, because Spark would otherwise resample the range
    boundaries on each evaluation.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "sort_range": spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(_ROW_MASK),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("sort_range").count().collect())
    sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    # Spark constant-folds this literal into an array, keeping the plan small with many partitions.
    offsets = from_json(
        lit(str(list(accumulate(sizes, initial=after + 1)))), "array<long>"
    )
    offset = offsets[col("sort_range")]
    return sorted_df.withColumn(output_col, col(output_col) + offset).drop("sort_range")


def running_sum(
    df: DataFrame,
    position_col: str,
    value_col: str,
    output_col: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value_col`` ordered by row number ``position_col``.

    Blocks of ``block_rows`` rows are summed independently. Only the block totals are moved to a
    single partition.
    """
    blocks_df = df.withColumn("block", expr(f"{position_col} div {block_rows}"))
    offset_window = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        blocks_df.groupBy("block")
        .agg(F.sum(value_col).alias("block_total"))
        .select(
            "block",
            coalesce(F.sum("block_total").over(offset_window), lit(0)).alias("carried"),
        )
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks_df.withColumn(output_col, F.sum(value_col).over(block_window))
        .join(offsets_df, "block")
        .select(*df.columns, (col(output_col) + col("carried")).alias(output_col))
    )
