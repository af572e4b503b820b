"""Row keys for corpus documents, and key-based filtering that avoids shuffling all the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from tillworks.plans.execution import materialize

# Composite row key. It includes the text hash because ids may be null or duplicated.
ROW_KEY = ("doc_id", "text_hash")

# Row keys are fixed-width, so a broadcast of this size takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 2**20


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select the row key and ``text`` of each document."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        "text",
    )


def row_order() -> Column:
    """Return a sort key that orders by id, nulls last. Only rows with equal id and text tie."""
    return struct(col("doc_id").isNull().alias("is_unnamed"), *ROW_KEY)


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Broadcast ``df`` to avoid a shuffle if its ``count`` fixed-width items are within the limit."""
    return broadcast(df) if count <= MAX_BROADCAST_KEYS else df


def split_by_keys(documents: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into matched and unmatched by materialized row ``keys``. Keeps all columns."""
    keys_df = broadcast_if_small(keys.select(*ROW_KEY).alias("wanted"), keys.count())
    join_condition = expr(
        "given.doc_id <=> wanted.doc_id AND xxhash64(given.text) = wanted.text_hash"
    )
    df = documents.alias("given")
    return df.join(keys_df, join_condition, "left_semi"), df.join(
        keys_df, join_condition, "left_anti"
    )


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return documents whose row key is marked ``kept`` in ``decisions`` or has no decision.

    Among rows with a decision, at most one is kept for each id and text.
    """
    changes_df = materialize(
        decisions.groupBy(*ROW_KEY)
        .agg(F.max("kept").alias("keeps_one"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1 OR NOT keeps_one")
    )
    _, unchanged_df = split_by_keys(documents, changes_df)
    if (duplicate_keys_df := changes_df.filter("keeps_one")).isEmpty():
        return unchanged_df
    duplicates_df, _ = split_by_keys(documents, duplicate_keys_df)
    return unchanged_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))
