import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tillworks.llm import batches, bpe, ragged
from tillworks.llm.bpe import Vocabulary

# Fragments whose boundaries exercise different pre-tokenization rules.
FRAGMENTS = [
    *"aAsStdm1 '\n\t\r!.\x00\x1c\x85\xa0 　́é中😀²",
    *("re", "ve", "ll", "  ", "aaa", " the", "<|endoftext|>", "<|endoftext", "|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join) | st.text()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_batch_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode_batch(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert batches.to_list_array(*encoded).to_pylist() == [
        encoding.ids for encoding in expected
    ]
    assert vocabulary.decode_batch(*encoded).to_pylist() == texts


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 50_300)), min_size=1)
)
def test_decode_batch_matches_reference_tokenizer(vocabulary, tokenizer, rows):
    ids = np.array([token_id for row in rows for token_id in row], np.int32)
    decoded = vocabulary.decode_batch(
        ids, ragged.lengths_to_offsets(np.array([len(row) for row in rows]))
    )
    assert decoded.to_pylist() == tokenizer.decode_batch(
        rows, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip_in_small_batches(
    spark, vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 400)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        generate_text(1, 50_000),
        "ab" * 20_000,
        "=" * 30_001,
    ] * 3
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts])
    )
    encoded_df = docs_df.withColumn("ids", vocabulary.encode("text"))
    result_df = encoded_df.select(
        "text", "ids", vocabulary.decode("ids"), vocabulary.round_trip("text")
    )
    assert result_df.count() == len(texts)
    for text, ids, decoded, round_trip in result_df.collect():
        assert (
            ids
            == round_trip.ids
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == round_trip.decoded == (text or "")


def test_decode_skips_null_and_invalid_ids(spark, vocabulary):
    ids_df = create_df(spark, [(None,), ([None, 64, -1],)], "ids array<int>")
    assert [text for (text,) in ids_df.select(vocabulary.decode("ids")).collect()] == [
        "",
        "a",
    ]


def test_invalid_utf8_is_replaced(spark, vocabulary):
    # Synthetic input that is deliberately invalid UTF-8.
    text = unhex(lit("61FF62")).cast("string")
    assert (
        spark.range(1).select(vocabulary.round_trip(text)).first()[0].decoded == "a�b"
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
