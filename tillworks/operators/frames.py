"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    parsed = inline(from_json(lit(rows_json), ArrayType(schema)))
    return spark.range(0, 1, numPartitions=1).select(parsed).filter(lit(bool(rows)))
