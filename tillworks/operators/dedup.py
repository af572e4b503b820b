"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from tillworks.operators.joins import lookup
from tillworks.plans.execution import materialize


def group_by_text(df: DataFrame, key: str, *extra_keys: str | Column) -> GroupedData:
    """Group by a string key for a sort-based aggregation, such as ``min`` over a struct.

    Spark's sorter compares an 8-byte key prefix and falls back to a slow full comparison on ties.
    Business ids often share that prefix, so grouping by a hash first avoids the slow path.
    """
    return df.groupBy(xxhash64(key).alias("key_hash"), key, *extra_keys)


def deduplicate_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` in ascending ``order``, breaking ties on the other columns.

    The result does not depend on partitioning or retries. Partial aggregation means each task
    shuffles one row per key, regardless of how many duplicates it reads.
    """
    sort_cols = [
        *order,
        *(name for name in df.columns if name != key and name not in order),
    ]
    min_rows = group_by_text(df, key).agg(F.min(struct(*sort_cols)).alias("least"))
    return min_rows.select(key, "least.*").select(*df.columns)


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs more than once.

    Most keys are usually unique, so finding duplicates from the key column alone leaves few rows
    for the more expensive downstream steps.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").drop("count")
    )
    return lookup(df, duplicate_keys, key, "inner")
