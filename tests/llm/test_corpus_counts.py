from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import create_df, generate_text, words_of
from tests.support.compare import collect_rows
from tillworks.llm import batches, corpus_counts, ragged
from tillworks.llm.word_blocks import hash_words, store_blocks

TEXTS = st.lists(st.sampled_from([*"aAbÉé\0\x1c\xa0 \t\n\v\f\r", "abcdefgh"])).map(
    "".join
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | TEXTS, min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["ahead", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize(("fan_out", "most_senders"), [(4096, 200), (4, 30)])
def test_totals_are_exact_for_any_number_of_shuffle_rounds(
    spark, monkeypatch, fan_out, most_senders
):
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(corpus_counts, "KEYS_PER_SHARD", 100)
    texts = [None, *(f"everywhere {generate_text(seed, 28)}" for seed in range(200))]
    expected = Counter(word for text in texts for word in words_of(text))

    def attach_word_totals(block, totals):
        _, inverse_indices = np.unique(block.words, return_inverse=True)
        return block.annotated(
            totals=batches.to_list_array(totals[0][inverse_indices], block.offsets)
        )

    blocks = store_blocks(create_df(spark, enumerate(texts)), block_bytes=1)
    counts_df = corpus_counts.count_keys(
        blocks, lambda block: ragged.value_counts(block.words)
    )
    schema = "doc_id long, totals array<long>"
    actual = collect_rows(
        corpus_counts.map_with_totals(blocks, [counts_df], attach_word_totals, schema)
    )
    assert actual == [
        (doc_id, [expected[w] for w in words_of(text)])
        for doc_id, text in enumerate(texts)
    ]
    sizes = counts_df.agg(F.sum("n_keys"), F.sum("n_counted")).first()
    assert sizes == (len(expected), expected.total())
    assert max(Counter(collect_rows(counts_df, "shard")).values()) <= most_senders
