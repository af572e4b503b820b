"""Splitting of tokenized documents into pieces, and assembly of pieces into training sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
)

from tillworks.llm import batches, ragged
from tillworks.llm.bpe import PORTION_BYTES, Vocabulary

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). Only a document's first piece may be short.

    Null or empty text yields a one-token piece. Null ids and duplicate rows are processed as usual.
    """

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode_batch(texts)
        n_tokens = np.diff(offsets) + 1
        piece_offsets = ragged.lengths_to_offsets(-(-n_tokens // capacity))
        lengths = np.full(piece_offsets[-1], capacity)
        lengths[piece_offsets[:-1]] = (n_tokens - 1) % capacity + 1
        bounds = ragged.lengths_to_offsets(lengths)
        first_piece_indices = np.repeat(piece_offsets[:-1], np.diff(piece_offsets))
        pieces = batches.to_struct_array(
            piece=(np.arange(len(lengths)) - first_piece_indices).astype(np.int32),
            start=bounds[:-1] - bounds[first_piece_indices],
            length=lengths,
            ids=batches.pack(np.insert(ids, offsets[1:], end_id).astype("<u4"), bounds),
        )
        return batches.to_list_array(pieces, piece_offsets)

    pieces = batches.map_texts(encode_and_split, "text", _PIECES_SCHEMA, PORTION_BYTES)
    return documents.select("doc_id", inline(pieces))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets"))
    )
