"""Materialized blocks of hashed words, the corpus format shared by the n-gram operators.

Text is split into words on ASCII whitespace (space, tab, line feed, vertical tab, form feed and
carriage return), and A-Z is lowercased. Words and n-grams are identified by 64-bit hashes.
Documents never span blocks. Blocks are materialized once, so later passes and task retries all
read the same data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tillworks.llm import batches, ragged
from tillworks.plans.execution import materialize

# Processing a block takes about 30 times its text size in memory.
BLOCK_BYTES = 4 * 2**20

_START_OF_TEXT = 1
# Lowercases A-Z and maps ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBlock:
    """A block of tokenised documents.

    ``documents`` holds every column except ``text``, ``words`` the flattened word hashes, and
    ``offsets`` the document boundaries within ``words``.
    """

    number: int
    documents: pa.RecordBatch
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read_all(cls, record_batches: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        """Deserialise blocks from the rows produced by ``store_blocks``."""
        for batch in record_batches:
            for row in batch.to_struct_array():
                vocabulary = np.frombuffer(row["vocabulary"].as_py(), np.uint64)
                yield cls(
                    number=row["block"].as_py(),
                    documents=pa.RecordBatch.from_struct_array(row["documents"].values),
                    words=vocabulary[_inflate(row["words"].as_py())],
                    offsets=row["offsets"].values.to_numpy(),
                )

    def annotated(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Return the documents as a table with ``columns`` added."""
        return pa.table(
            dict(zip(self.documents.column_names, self.documents.columns)) | columns
        )


def store_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenise ``text`` into materialized blocks, keeping the other columns.

    Null text is treated as empty.
    """
    batches.ship_package(documents.sparkSession)

    def to_blocks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for batch_slice in batches.iter_batch_slices(batch["text"], block_bytes):
                yield _build_block(batch[batch_slice])

    schema = (
        f"documents array<{documents.drop('text').schema.simpleString()}>, offsets array<long>,"
        "n_items long, vocabulary binary, words binary"
    )
    blocks = documents.mapInArrow(to_blocks, schema)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise ``texts`` and return the flattened word hashes and per-text offsets."""
    data, offsets = batches.unpack(texts)
    padded = data.tobytes().translate(_NORMALIZATION_TABLE) + b" " * 8
    is_word = np.frombuffer(padded, np.uint8, len(data) + 1) != ord(" ")
    follows_word = np.roll(is_word, 1)
    is_boundary = is_word != follows_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & is_word)
    lengths = np.flatnonzero(is_boundary & follows_word) - starts
    return _hash_spans(padded, starts, lengths), np.searchsorted(starts, offsets)


def ngram_keys(word_hashes: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each word, padding short contexts with a start-of-text marker."""
    keys = word_hashes
    for _ in range(order - 1):
        contexts = ragged.lag(keys, offsets, _START_OF_TEXT)
        keys = ragged.mix64(contexts * ragged.HASH_STEP + word_hashes)
    return keys


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each 8-byte chunk with its distance from the span's end, then sum the hashes per span."""
    sliding_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    offsets = ragged.lengths_to_offsets(n_chunks)
    chunk_starts = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], n_chunks
    )
    remaining = np.repeat(starts + lengths, n_chunks) - chunk_starts
    content_hashes = ragged.mix64(
        sliding_windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = ragged.mix64(
        content_hashes + remaining.view(np.uint64) * ragged.HASH_STEP
    )
    return ragged.reduce_segments(np.add, chunk_hashes, offsets)


def _build_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = hash_words(documents["text"])
    words = pa.array(hashes).dictionary_encode()
    metadata = {
        name: documents[name] for name in documents.column_names if name != "text"
    }
    return pa.record_batch(
        {
            "documents": batches.to_list_array(
                batches.to_struct_array(**metadata), [0, len(documents)]
            ),
            "offsets": batches.to_list_array(offsets, [0, len(offsets)]),
            "n_items": [len(hashes) + len(documents)],
            "vocabulary": [words.dictionary.to_numpy().tobytes()],
            "words": [_deflate(words.indices.to_numpy())],
        }
    )


def _deflate(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with zstd, split into byte planes as the high bytes are mostly zero."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), level=1)


def _inflate(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(np.int32)
