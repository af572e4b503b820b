"""Byte-level byte-pair encoding in batched merge rounds.

The distinct words in a few megabytes of text are stored in one flat symbol array. Each round merges
the lowest-ranked pair of every word, looking up ranks by binary search in the sorted pair keys.
No shuffle is needed, and a task holds one batch of text at a time.
"""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col

from tillworks.llm import batches, ragged
from tillworks.llm.pretokenizer import word_offsets

# Larger batches deduplicate more words, so they need fewer merges but more memory.
PORTION_BYTES = 2 * 2**20

_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN_RANK = -1
_NO_SYMBOL = -1

# Bytes that vocabulary files represent as the character with the same code point.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. It builds column expressions, leaving other columns unchanged.

    Null and empty texts encode to no ids. Texts are never truncated. A special token's string in
    the input is encoded as that token, and no tokens are added automatically.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file, rejecting anything but plain byte-level BPE."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(settings):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = settings["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["model"]["merges"]
        ]

        bytes_by_id = {token_id: content for content, token_id in special_ids.items()}
        for token, token_id in ids.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = bytes(map(alphabet.index, token))
        left, right = (
            np.array([ids[pair[side]] for pair in pairs], np.int32) for side in (0, 1)
        )
        keys = _pair_keys(left, right)
        return cls(
            tokens=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 1)
                ]
            ),
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            special_ids=special_ids,
            pair_keys=np.sort(keys),
            pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
            merged_ids=np.array([ids["".join(pair)] for pair in pairs], np.int32),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids."""

        def encode_texts(texts: pa.Array) -> pa.Array:
            return batches.to_list_array(*self.encode_batch(texts))

        return batches.map_texts(encode_texts, text, "array<int>", PORTION_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids and replacing invalid UTF-8."""

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            offsets = ragged.lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return self.decode_batch(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )

        ids = col(ids) if isinstance(ids, str) else ids
        return batches.map_in_batches(decode_ids, ids, "string", PORTION_BYTES // 4)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = self.encode_batch(texts)
            return batches.to_struct_array(
                ids=batches.to_list_array(*encoded), decoded=self.decode_batch(*encoded)
            )

        return_type = "ids array<int>, decoded string"
        return batches.map_texts(encode_and_decode, text, return_type, PORTION_BYTES)

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts as flat token ids and per-text offsets."""
        data, offsets = batches.unpack(texts)
        word_bounds = word_offsets(data, offsets, self.special_ids)
        words = batches.pack(data, word_bounds).dictionary_encode()
        encoded = batches.pack(*self._merge(*self._symbols_of(words.dictionary)))
        ids, id_offsets = batches.unpack(encoded.take(words.indices), np.int32)
        return ids, id_offsets[np.searchsorted(word_bounds, offsets)]

    def decode_batch(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flat token ids and offsets into a batch of texts."""
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, token_offsets = batches.unpack(self.tokens.take(valid_ids))
        contents = batches.pack(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def _symbols_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte to a symbol. A special token becomes one symbol at its first byte."""
        data, offsets = batches.unpack(words)
        symbols = self.byte_ids[data]
        for content, token_id in self.special_ids.items():
            if (word_index := words.index(content).as_py()) >= 0:
                symbols[offsets[word_index] : offsets[word_index + 1]] = _NO_SYMBOL
                symbols[offsets[word_index]] = token_id
        return symbols, offsets

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run merge rounds until no ranked pair remains. Finished words skip later rounds."""
        output_ids = np.full(len(symbols), _NO_SYMBOL, np.int32)
        positions = np.flatnonzero(symbols != _NO_SYMBOL)
        symbols = symbols[positions]
        lengths = np.diff(np.searchsorted(positions, offsets))
        ranks = np.full(len(symbols), _UNKNOWN_RANK, np.int32)

        while len(lengths):
            word_bounds = ragged.lengths_to_offsets(lengths)
            ranks[word_bounds[1:] - 1] = _NO_MERGE
            unranked = np.flatnonzero(ranks == _UNKNOWN_RANK)
            keys = _pair_keys(symbols[unranked], symbols[unranked + 1])
            ranks[unranked] = self.pair_ranks[ragged.find_sorted(self.pair_keys, keys)]

            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_bounds[:-1]), lengths)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[positions[finished]] = symbols[finished]

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = _UNKNOWN_RANK
            is_active[merge_indices + 1] = False
            lengths = np.add.reduceat(is_active, word_bounds[:-1])
            lengths = lengths[lengths > 0]
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]

        positions = np.flatnonzero(output_ids != _NO_SYMBOL)
        return output_ids[positions], np.searchsorted(positions, offsets)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    runs = ragged.run_offsets(indices - np.arange(len(indices)))
    return indices[(indices - np.repeat(indices[runs[:-1]], np.diff(runs))) & 1 == 0]


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if printable, otherwise the next one from U+0100."""
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in _PRINTABLE else next(substitutes)) for byte in range(0x100)
    )


def _is_plain_byte_level(settings: dict[str, Any]) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not settings["normalizer"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token[name] for token in settings["added_tokens"] for name in match_flags
        )
    )
