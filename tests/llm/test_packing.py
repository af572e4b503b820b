import bisect
import random
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.compare import sort_rows, collect_rows
from tillworks.llm.packing import pack_pieces
from tillworks.llm.pieces import assemble_sequences, split_into_pieces

CAPACITY = 128
RNG = random.Random(1)
LENGTHS = {
    "any length": [RNG.randint(1, CAPACITY) for _ in range(3000)],
    "mostly short": [
        min(CAPACITY, 1 + int(RNG.lognormvariate(3.2, 1))) for _ in range(3000)
    ],
    "one length": [43] * 1000,
    "a flood of the shortest": [1] * 5000 + [100] * 30 + [CAPACITY] * 5,
}


def best_fit_decreasing(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else CAPACITY) - length,
        )
    return len(free_space)


def pack_and_get_lengths(spark, lengths):
    """Pack the pieces, assert there are no gaps or overlaps, and return their lengths per sequence."""
    pieces_df = with_conflicting_columns(
        create_df(spark, enumerate(lengths), "name long, length int")
    )
    packed_df = pack_pieces(pieces_df.withColumnRenamed("key", "offset"), CAPACITY)
    rows = collect_rows(packed_df, "sequence_id", "offset", "length", "name", "size")
    assert sorted(row[2:] for row in rows) == sorted(
        (n, i, "own") for i, n in enumerate(lengths)
    )
    sequences = []
    for _, sequence_rows in groupby(rows, lambda row: row[0]):
        _, offsets, piece_lengths, *_ = zip(*sequence_rows)
        assert [*offsets, sum(piece_lengths)] == [
            0,
            *accumulate(piece_lengths),
        ] and sum(piece_lengths) <= CAPACITY
        sequences.append(piece_lengths)
    return sequences


@pytest.mark.parametrize("case", LENGTHS)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, case):
    assert len(
        pack_and_get_lengths(spark, LENGTHS[case])
    ) <= 1.01 * best_fit_decreasing(LENGTHS[case])


def test_packing_uses_best_fit_and_next_best_on_conflict(spark, as_if_large):
    sequences = pack_and_get_lengths(spark, [70, 90, 100, 120, 27, 26, 8])
    assert sorted(sequences) == [(70,), (90, 26), (100, 27), (120, 8)]


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(create_df(spark, [(5,), (length,)], "length int"), CAPACITY)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, tokenizer):
    texts = [None, "", " a" * (CAPACITY - 1), " a" * CAPACITY, generate_text(1, 5000)]
    rows = [*enumerate(texts), (1, ""), (None, "no id")]
    pieces_df = split_into_pieces(
        with_conflicting_columns(create_df(spark, rows)), vocabulary, CAPACITY, end_id=0
    )
    packed_df = pack_pieces(pieces_df, CAPACITY)
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = [
        (
            *row[:3],
            *np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
                : row.length
            ],
        )
        for row in packed_df.collect()
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(sorted(range(len(ids), 0, -CAPACITY))):
            start = max(end - CAPACITY, 0)
            expected.append((doc_id, piece, start, *ids[start:end]))
    assert sort_rows(actual) == sort_rows(expected)
