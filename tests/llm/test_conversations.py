import random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.compare import collect_rows
from tillworks.llm.conversations import format_conversations, link_messages
from tillworks.llm.quotes import split_message
from tillworks.llm.reply_trees import reply_order, with_preceding_max

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
LONG_TEXT = generate_text(1, 30_000)

# Synthetic messages, each paired with its expected (parent_turn, quote_level, position, depth).
THREAD_CASES = [
    ((1, 0, "user", "Is the shop open today? I need\nsome bread."), (None, None, 0, 0)),
    (
        (1, 1, "clerk", "> IS THE SHOP\n>   open today?\n\nYes, until six."),
        (0, 1, 1, 1),
    ),
    (
        (1, 2, "baker", "Bread is sold out.\n\nA guest wrote:\n\n> some bread."),
        (0, 1, 3, 1),
    ),
    (
        (1, 3, "user", ">> Is the shop open today?\n> Yes, until six.\nThanks."),
        (1, 1, 2, 2),
    ),
    (
        (1, 4, "user", "> > Bread is sold out.\n> A lost message.\nThanks."),
        (2, 2, 4, 2),
    ),
    ((1, 5, "clerk", "> Thanks.\nWelcome."), (4, 1, 5, 3)),
    (
        (1, 6, "user", "> Welcome.\nHm.\n> I need some bread.\nRolls, then."),
        (0, 1, 6, 1),
    ),
    ((1, 7, "user", "> Nobody said this.\nA new topic."), (None, None, 0, 0)),
    (
        (2, 0, "user", "> Yes, until six.\n> Said later.\nElsewhere."),
        (None, None, 0, 0),
    ),
    ((2, 1, "user", "Said later."), (None, None, 0, 0)),
    ((None, None, None, LONG_TEXT), (None, None, 0, 0)),
    ((None, 1, "user", f"> {LONG_TEXT}\nToo long."), (None, 1, 1, 1)),
    *[
        ((3, 0, "user", text), (None, None, 0, 0))
        for text in (None, "", "Twice.", "Twice.")
    ],
]


@pytest.fixture(scope="module")
def linked(spark):
    messages_df = create_df(
        spark, [message for message, _ in THREAD_CASES[::-1]], MESSAGE_SCHEMA
    )
    return link_messages(with_conflicting_columns(messages_df))


def test_replies_are_linked_and_ordered(spark, linked):
    schema = "conv_id long, turn long, parent_turn long, quote_level int, position long, depth long"
    expected_df = create_df(
        spark, [(*message[:2], *link) for message, link in THREAD_CASES], schema
    )
    assert collect_rows(linked, *expected_df.columns) == collect_rows(expected_df)


@pytest.mark.parametrize("block_messages", [1, 5])
def test_links_messages_across_blocks(spark, linked, block_messages):
    messages_df = create_df(
        spark, [message for message, _ in THREAD_CASES], MESSAGE_SCHEMA
    )
    assert collect_rows(link_messages(messages_df, block_messages)) == collect_rows(
        linked
    )


@pytest.mark.parametrize(
    "gap", ["  ", "\t", "\r", "\x1f", "\x85", "\xa0", "\u1680", " \u2028"]
)
def test_split_message_normalizes_whitespace(gap):
    normalized_text = "Why not? Do it! Now. Or never"
    raw_text = f"{gap}{normalized_text.replace(' ', gap)}{gap}"
    _, passages = split_message(normalized_text)
    assert len(passages) == 5 and split_message(raw_text)[1] == passages


def test_formatting_splits_conversations_and_strips_quotes(linked):
    chats_df = format_conversations(linked.filter("conv_id = 1"), 4, template="%s: %s|")
    assert [chat for *_, chat in collect_rows(chats_df, "thread", "part", "chat")] == [
        "user: Is the shop open today? I need\nsome bread.|clerk: Yes, until six.|user: Thanks.|"
        "baker: Bread is sold out.|",
        "user: Thanks.|clerk: Welcome.|user: Hm.\nRolls, then.|",
        "user: A new topic.|",
    ]
    (null_id_row,) = format_conversations(linked.filter("conv_id IS NULL")).collect()
    assert (
        null_id_row.chat
        == f"<|unknown|>\n{LONG_TEXT}\n<|end|>\n<|user|>\nToo long.\n<|end|>\n"
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            link_messages(create_df(spark, [], MESSAGE_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "text", ["```\n>>> 1 > 0\n```\nSee?", "As I wrote:\nno quote", "a > b"]
)
def test_quote_like_text_is_preserved(text):
    body, passages = split_message(text)
    assert body == text and {level for level, *_ in passages} == {0}


def test_reply_order_matches_preorder_traversal(spark):
    rng = random.Random(1)
    parent_choices = (
        [None, 0, i - 1, i - 1, i - 1, rng.randrange(i)] for i in range(1, 300)
    )
    parents = [None, *map(rng.choice, parent_choices)]

    def traverse(node, depth):
        yield node, depth
        for child in (i for i, parent in enumerate(parents) if parent == node):
            yield from traverse(child, depth + 1)

    expected = [
        (node, root, position, depth)
        for root, parent in enumerate(parents)
        if parent is None
        for position, (node, depth) in enumerate(traverse(root, 0))
    ]
    order_df = reply_order(
        create_df(spark, enumerate(parents), "number long, parent long")
    )
    assert collect_rows(order_df) == sorted(expected)


def test_preceding_max_propagates_across_all_null_blocks(spark):
    value_col = when(col("id").isin(2, 3, 17), col("id")).alias("offer")
    df = spark.range(20).select(
        col("id").alias("number"), lit("hot").alias("key"), value_col
    )
    actual = collect_rows(with_preceding_max(df, block_messages=4), "number", "latest")
    assert [latest for _, latest in actual] == [None] * 3 + [2] + [3] * 14 + [17] * 2
