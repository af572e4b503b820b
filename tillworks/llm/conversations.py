"""Reconstruction of training conversations from messages that quote each other, such as emails.

Each passage of a message is hashed. A quoted passage is joined to the latest earlier message that
contains it unquoted. A message's parent is the source of most of its outermost quote. Only hashes
are joined, and no step holds a whole conversation in memory, regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.quotes import parse_quotes
from tillworks.llm.reply_trees import (
    BLOCK_MESSAGES,
    reply_order,
    with_block,
    with_preceding_max,
)
from tillworks.operators.numbering import number_rows
from tillworks.plans.execution import materialize, short_lived_shuffles

# Format string for one message; takes its role and text.
CHAT_TEMPLATE = "<|%s|>\n%s\n<|end|>\n"


def link_messages(messages: DataFrame, block_size: int = BLOCK_MESSAGES) -> DataFrame:
    """Link each message to its parent and strip quoted passages from its ``text``.

    A message can quote messages with the same ``conv_id`` (such as a topic or mailing list) and an
    earlier ``turn``. Returns each row with its ``conv_id``, ``turn``, ``role``, ``text``,
    ``parent_turn``, ``quote_level`` (of the link: above 1 if an intermediate message is missing),
    ``thread`` (the reply tree's id), and its ``position`` and ``depth`` in that tree.

    A message with no matched quotes starts a thread, and its quotes are still stripped. Null text
    is treated as empty, and texts are never truncated. A null ``conv_id`` is a regular key, and a
    null ``turn`` sorts first. Ties on turn are broken by role and text; duplicate rows are kept.
    ``block_size`` limits how many messages are searched together and does not affect results.
    """
    parsed_df = messages.select(
        "conv_id", "turn", "role", parse_quotes("text").alias("parsed")
    )
    with short_lived_shuffles(messages.sparkSession):
        sort_keys = ["conv_id", "turn", "role", xxhash64("parsed")]
        numbered_df = number_rows(materialize(parsed_df), sort_keys, "number")
        parents_df = _find_parent_messages(numbered_df, block_size)
        links_df = materialize(
            numbered_df.select("number").join(parents_df, "number", "left")
        )
        positions_df = reply_order(links_df)
    return numbered_df.join(links_df.join(positions_df, "number"), "number").select(
        "conv_id",
        "turn",
        "role",
        col("parsed.body").alias("text"),
        "parent_turn",
        "quote_level",
        "thread",
        "position",
        "depth",
    )


def format_conversations(
    linked_df: DataFrame, part_size: int = 256, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Group the output of ``link_messages`` into conversations in reply order.

    Returns ``conv_id``, ``thread``, ``part``, ``messages`` and the rendered ``chat`` text, in which
    a null role appears as ``unknown``. Threads with more than ``part_size`` messages are split into
    multiple parts, which bounds row size without truncating any thread.
    """

    def render(message: Column) -> Column:
        return format_string(
            template, coalesce(message.role, lit("unknown")), message.text
        )

    message = struct(
        "position", "turn", "parent_turn", "quote_level", "depth", "role", "text"
    )
    return (
        linked_df.groupBy(
            "conv_id", "thread", expr(f"position div {part_size}").alias("part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .withColumn("chat", array_join(transform("messages", render), ""))
    )


def _extract_passages(numbered_df: DataFrame) -> DataFrame:
    """Explode messages into passages. ``offer`` marks unquoted passages as candidate sources."""
    return numbered_df.select(
        "conv_id", "number", "turn", inline("parsed.passages")
    ).select(
        struct("passage", "conv_id").alias("key"),
        "number",
        "level",
        "weight",
        when(col("level") == 0, struct("number", "turn")).alias("offer"),
    )


def _get_block_boundary_messages(numbered_df: DataFrame, block_size: int) -> DataFrame:
    """Return messages of each block's first and last conversation; only these can span blocks."""
    blocks_df = with_block(numbered_df, block_size)
    boundaries_df = blocks_df.groupBy("block").agg(
        min_by("conv_id", "number").alias("opening"),
        max_by("conv_id", "number").alias("closing"),
    )
    joined_df = blocks_df.join(materialize(boundaries_df), "block")
    return joined_df.filter("conv_id <=> opening OR conv_id <=> closing")


def _find_parent_messages(numbered_df: DataFrame, block_size: int) -> DataFrame:
    """Select parents by outermost matched quote level, then most characters, then latest source."""
    boundary_passages_df = _extract_passages(
        _get_block_boundary_messages(numbered_df, block_size)
    )
    return (
        with_preceding_max(
            _extract_passages(numbered_df), block_size, boundary_passages_df
        )
        .filter("level > 0 AND latest IS NOT NULL")
        .groupBy("number", "level", "latest")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("number")
        .agg(F.max(struct(-col("level"), "weight", "latest", "level")).alias("best"))
        .selectExpr(
            "number",
            "best.latest.number AS parent",
            "best.latest.turn AS parent_turn",
            "best.level AS quote_level",
        )
    )
