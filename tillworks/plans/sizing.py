"""DataFrame size estimation and size-based repartitioning."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def estimated_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size: measured for files and caches, otherwise pessimistic."""
    return _plan_size_bytes(_optimized_plan(df))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and caches that ``df`` reads."""
    leaves = _optimized_plan(df).collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    return _parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    )


def is_small(df: DataFrame, tasks: float = 0.25) -> bool:
    """Return whether the input size is at most ``tasks`` times the target partition size."""
    return input_bytes(df) <= tasks * target_partition_bytes(df.sparkSession)


def repartition_to_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to one partition per core, round-robin or by the hash of ``columns``."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def repartition_if_small(df: DataFrame, tasks: float = 0.25) -> DataFrame:
    """Repartition a small input to parallelize expensive work. A large input is not shuffled."""
    return repartition_to_cores(df) if is_small(df, tasks) else df


def _optimized_plan(df: DataFrame) -> JavaObject:
    """Return a copy's optimized plan, since ``df`` would memoize its own and miss later caching."""
    return df.alias("sized")._jdf.queryExecution().optimizedPlan()


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)
