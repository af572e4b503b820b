"""Skew-aware joins for large DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillworks.plans.sizing import (
    broadcast_threshold,
    estimated_bytes,
    input_bytes,
    is_small,
)

# Hashes are fixed-width, so this many take 16 MiB regardless of key length.
MAX_BROADCAST_HASHES = 2 * 2**20
# Broadcasting them only pays off if the table has several rows per hash, about this many bytes.
_TABLE_BYTES_PER_HASH = 64

# A hot key is salted until each bucket holds at most 1/N of the rows an average task joins.
_SALT_BUCKETS_PER_TASK = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique on ``key``; ``how`` is left or inner.

    A table within the session's broadcast threshold is broadcast. A larger one uses a shuffle
    join, with the hot keys of ``rows`` salted across tasks. Detecting hot keys rescans the key
    column of ``rows``, so pass a materialized or cached DataFrame. Pass ``table_bytes`` if the
    table size is already known.
    """
    return _join(rows, table, key, how, table_bytes, counted=rows)


def lookup_all(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup`` for each entry of ``tables``, which maps join keys to lookup tables.

    If ``rows`` is expensive to compute, pass its source DataFrame as ``drawn_from`` to count keys
    there instead. The source must contain every key in ``rows``.
    """
    joined_df = rows
    key_source_df = rows if drawn_from is None else drawn_from
    for key, table in tables.items():
        joined_df = _join(joined_df, table, key, how, None, key_source_df)
    return joined_df


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows of a large ``table`` that cannot match ``keys_df`` in a join on ``key``.

    This avoids shuffling the full table when joining a daily increment to years of history. It is
    only an optimization: ``keys_df`` is counted first, and unless it is small, the table is
    returned unfiltered.
    """
    if is_small(table) or not _should_prefilter(keys_df.count(), input_bytes(table)):
        return table
    return _semi_join_on_hash(table, keys_df, key)


def _should_prefilter(key_count: int, table_bytes: int) -> bool:
    return key_count <= min(MAX_BROADCAST_HASHES, table_bytes // _TABLE_BYTES_PER_HASH)


def _semi_join_on_hash(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    hashes_df = keys_df.select(xxhash64(key).alias("wanted_hash"))
    return table.join(
        broadcast(hashes_df), xxhash64(key) == col("wanted_hash"), "left_semi"
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    size: int | None,
    counted: DataFrame,
) -> DataFrame:
    size = estimated_bytes(table) if size is None else size
    if size <= broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(table), key, how)

    row_count = counted.count()
    if _should_prefilter(row_count, size):
        table = _semi_join_on_hash(table, counted, key)
    hot_keys_df = broadcast(_hot_keys(counted, key, row_count))
    is_hot = xxhash64(key) == col("hot_hash")
    buckets = coalesce("hot_parts", lit(1))
    # The salt is deterministic so that a retried task assigns the same buckets. Including the
    # partition ID spreads identical rows across buckets.
    salt = when(buckets > 1, pmod(F.hash(spark_partition_id(), *rows.columns), buckets))
    salted_df = rows.join(hot_keys_df, is_hot, "left").select(
        *rows.columns, salt.otherwise(0).alias("salt")
    )
    replicated_df = table.join(hot_keys_df, is_hot, "left").select(
        *table.columns, explode(sequence(lit(0), buckets - 1)).alias("salt")
    )
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def _hot_keys(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    Each hot key fills more than one bucket, so there are always fewer hot keys than buckets. Null
    counts as a key, because a left join sends all null-key rows to the same partition.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = row_count // total_buckets + 1
    return (
        rows.groupBy(xxhash64(key).alias("hot_hash"))
        .agg(ceil(count("*") / rows_per_bucket).cast("int").alias("hot_parts"))
        .filter("hot_parts > 1")
    )
