"""Order reply trees without shuffling a whole thread, or a message's replies, to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tillworks.operators.frames import union_all
from tillworks.plans.execution import materialize

# Number of consecutive messages per block, which bounds the size of a window partition.
BLOCK_MESSAGES = 2**14


def with_block(df: DataFrame, block_messages: int) -> DataFrame:
    """Add a ``block`` column that buckets ``number`` into ranges of size ``block_messages``."""
    return df.withColumn("block", expr(f"number div {block_messages}"))


def with_preceding_max(
    df: DataFrame,
    block_messages: int = BLOCK_MESSAGES,
    cross_block_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``latest``: the maximum ``offer`` over rows with the same ``key`` and a lower ``number``.

    To handle skewed keys, the window runs within each block, and only one aggregated row per key
    and block is compared across blocks. If the rows whose key may span several blocks are known,
    pass them as ``cross_block_df`` so that the remaining rows are shuffled only once.
    """
    frame_bounds = Window.unboundedPreceding, -1
    row_window = (
        Window.partitionBy("key", "block").orderBy("number").rangeBetween(*frame_bounds)
    )
    block_window = Window.partitionBy("key").orderBy("block").rowsBetween(*frame_bounds)
    preceding_block_max = (
        with_block(df if cross_block_df is None else cross_block_df, block_messages)
        .groupBy("key", "block")
        .agg(F.max("offer").alias("offer"))
        .select("key", "block", F.max("offer").over(block_window).alias("carry"))
        .filter("carry IS NOT NULL")
    )
    return (
        with_block(df, block_messages)
        .withColumn("latest", F.max("offer").over(row_window))
        .join(preceding_block_max, ["key", "block"], "left")
        .select(*df.columns, coalesce("latest", "carry").alias("latest"))
    )


def reply_order(messages: DataFrame) -> DataFrame:
    """Return each message's ``number``, ``thread`` (its root's number), ``position`` and ``depth``.

    ``messages`` must be a materialized DataFrame of ``number`` and ``parent``, where ``parent`` is
    a lower number or null. Positions are zero-based and follow a depth-first preorder traversal.

    The Euler tour of each tree is a linked list of entry and exit events, each pointing to its
    predecessor. Pointer doubling computes prefix sums from the root in log2(size) joins on unique
    keys. Events that have reached the root are not materialized again, so later joins scale only
    with the long threads.
    """
    tour = materialize(_euler_tour(messages))
    resolved = []
    while not tour.filter("stop % 2 = 0 AND back IS NOT NULL").isEmpty():
        next_tour = (
            tour.alias("near")
            .join(
                union_all([tour, *resolved]).alias("far"), expr("near.back = far.stop")
            )
            .selectExpr(
                "near.stop",
                "far.back",
                "near.entered + far.entered AS entered",
                "near.descent + far.descent AS descent",
                "far.thread",
            )
        )
        resolved.append(tour.filter("back IS NULL"))
        tour = materialize(next_tour)
    entries = union_all([tour, *resolved]).filter("stop % 2 = 0")
    return entries.selectExpr(
        "stop div 2 AS number",
        "thread",
        "entered - 1 AS position",
        "descent - 1 AS depth",
    )


def _euler_tour(messages: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list in which ``back`` points to the previous ``stop``.

    ``stop`` is ``2n`` for the entry event of message n and ``2n + 1`` for its exit event.
    """
    replies = messages.filter("parent IS NOT NULL")
    siblings = with_preceding_max(
        replies.selectExpr("number", "parent AS key", "number AS offer")
    )
    last_replies = (
        replies.groupBy("parent").agg(F.max("number")).toDF("number", "last_reply")
    )
    roots = messages.filter("parent IS NULL").selectExpr(
        "2 * number", "NULL", "1L", "1L", "number"
    )
    entries = siblings.selectExpr(
        "2 * number", "nvl(2 * latest + 1, 2 * key)", "1L", "1L", "NULL"
    )
    exits = replies.join(last_replies, "number", "left").selectExpr(
        "2 * number + 1", "nvl(2 * last_reply + 1, 2 * number)", "0L", "-1L", "NULL"
    )
    return (
        roots.union(entries)
        .union(exits)
        .toDF("stop", "back", "entered", "descent", "thread")
    )
