"""Exact deduplication using an extendible hash index in shared storage, entirely in the JVM.

1. Hash each text to a key, and grow a hash directory until each bucket fits in one task.
2. Repartition entries by bucket. Text is shuffled only for entries that share their key.
3. Each task builds a hash chain per key, with one link for each distinct byte string, and
   writes its buckets to shared storage.

A hot key that exceeds a bucket on its own, such as one covering a third of the corpus, is salted
across overflow pages in separate tasks. Their chains are reconciled using one text per page and link.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftleft,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from tillworks.llm.documents import (
    ROW_KEY,
    filter_by_decisions,
    select_keyed_text,
    split_by_keys,
)
from tillworks.llm.hash_directory import MAX_DEPTH, HashDirectory
from tillworks.operators.joins import lookup
from tillworks.plans.execution import materialize
from tillworks.plans.sizing import target_partition_bytes

# Approximate shuffle size of an entry, excluding its text.
_ENTRY_BYTES = 128
_CHAIN_LINK_COLUMNS = ["key", "page", "link"]


def find_duplicates(
    documents: DataFrame, bucket_bytes: int | None = None, key_bits: int = 64
) -> DataFrame:
    """Group documents whose ``text`` is identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in the group),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalized text) and ``text_hash``.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort lowest. Duplicate rows are all counted, and exactly one row per group is ``kept``.

    ``bucket_bytes`` defaults to the session's target partition size. Reducing ``key_bits``
    lengthens the hash chains but never changes the results.
    """
    index_df = build_index(
        documents,
        bucket_bytes or target_partition_bytes(documents.sparkSession),
        key_bits,
    )
    decisions_df = index_df.filter("pages = 1").unionByName(
        _reconcile_overflow_pages(index_df.filter("pages > 1"))
    )
    return decisions_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that ``find_duplicates`` keeps, with all their columns."""
    return filter_by_decisions(
        documents, find_duplicates(documents).filter("group_size > 1")
    )


def build_index(
    documents: DataFrame, bucket_bytes: int, key_bits: int = 64
) -> DataFrame:
    """Materialize an entry per document, indexed by ``bucket``, ``page``, ``key`` and ``link``."""
    entries_df = materialize(
        _build_index_entries(documents, key_bits)
        .withColumn("n_bytes", octet_length("text"))
        .drop("text")
    )
    text_bytes = when(count("*") > 1, F.sum("n_bytes")).otherwise(0)
    key_stats_df = materialize(
        entries_df.groupBy("key").agg(
            count("*").alias("holders"),
            (count("*") * _ENTRY_BYTES + text_bytes).alias("load"),
        )
    )
    total_load = key_stats_df.agg(F.sum("load")).first()[0] or 0
    capacity = max(bucket_bytes, (total_load >> MAX_DEPTH - 1) + 1)
    directory = HashDirectory.fit(
        key_stats_df.filter(col("load") <= capacity), total_load, capacity
    )

    flagged_df = lookup(
        entries_df, materialize(key_stats_df.filter("holders > 1").drop("load")), "key"
    )
    flagged_df = materialize(flagged_df.drop("n_bytes"))
    candidates_df, _ = split_by_keys(documents, flagged_df.filter("holders > 1"))
    records = _build_index_entries(candidates_df, key_bits).unionByName(
        flagged_df.filter("holders IS NULL").drop("holders"), allowMissingColumns=True
    )
    n_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism, total_load // capacity
    )
    routed_df = _with_pages(directory.route(records), key_stats_df, capacity)
    return materialize(
        _resolve_hash_chains(routed_df.repartition(n_partitions, "bucket", "page"))
    )


def _build_index_entries(documents: DataFrame, key_bits: int) -> DataFrame:
    """Return each document's row key, normalized ``text``, digest and index ``key``."""
    text = coalesce("text", lit(""))
    # ``lower`` is much faster, but also changes non-ASCII letters, so use it only on ASCII text.
    normalized = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    hashes = {
        "key": shiftleft(xxhash64("text"), 64 - key_bits),
        "text_sha256": sha2("text", 256),
    }
    return (
        select_keyed_text(documents).withColumn("text", normalized).withColumns(hashes)
    )


def _with_pages(
    records: DataFrame, key_stats_df: DataFrame, capacity: int
) -> DataFrame:
    """Add the number of ``pages`` each record's key needs and the record's assigned ``page``.

    Each hot key exceeds a bucket's capacity, so there are fewer hot keys than directory slots.
    """
    hot_keys_df = key_stats_df.filter(col("load") > capacity).select(
        "key", ceil(col("load") / capacity).alias("pages")
    )
    return (
        records.join(broadcast(hot_keys_df), "key", "left")
        .fillna({"pages": 1})
        .withColumn("page", pmod(xxhash64(*ROW_KEY, spark_partition_id()), "pages"))
    )


def _resolve_hash_chains(records: DataFrame) -> DataFrame:
    """Assign a ``link`` to each distinct text in a hash chain and mark one row per link as kept."""
    chain_window = Window.partitionBy("bucket", "page", "key")
    link_window = Window.partitionBy("bucket", "page", "key", "text").orderBy(
        *map(desc, ROW_KEY)
    )
    full_window = link_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decisions_df = records.withColumns(
        {
            "keep_id": F.max("doc_id").over(full_window),
            "group_size": count("*").over(full_window),
            "kept": row_number().over(link_window) == 1,
        }
    )
    return decisions_df.withColumn(
        "link", dense_rank().over(chain_window.orderBy("text"))
    ).withColumn("text", when(col("kept") & (col("pages") > 1), col("text")))


def _reconcile_overflow_pages(overflow_df: DataFrame) -> DataFrame:
    """Merge per-page deduplication decisions across all links with the same text."""
    text_window = Window.partitionBy("key", "text").orderBy(*map(desc, ROW_KEY), "page")
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    links_df = overflow_df.filter("kept").select(
        *_CHAIN_LINK_COLUMNS,
        F.max("keep_id").over(full_window).alias("keep_id"),
        F.sum("group_size").over(full_window).alias("group_size"),
        (row_number().over(text_window) == 1).alias("leads"),
    )
    return (
        overflow_df.drop("keep_id", "group_size")
        .join(links_df, _CHAIN_LINK_COLUMNS)
        .withColumn("kept", col("kept") & col("leads"))
        .drop("leads")
    )
