"""Sentence splitting and word normalisation for classifying obfuscated text.

Words are lowercased and stripped to letters, marks and digits, so ``I.d.i.o.t!`` becomes ``idiot``.
Spaced-out letters such as ``i d i o t`` are merged into one word.
"""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillworks.llm import batches, ragged
from tillworks.llm.characters import CharacterLookupTable, texts_to_code_points

# Maximum words per sentence. Longer runs of unpunctuated text are split.
MAX_WORDS = 24
_MIN_SPACED_LETTERS = 3

_IGNORED, _STOP, _SPACE, _BREAK = range(4)


@dataclass(frozen=True)
class Sentences:
    """Tokenised sentences, each stored as a set of indices into a ``vocabulary`` of UTF-32 words.

    ``offsets`` groups ``words`` into sentences, and ``text_offsets`` groups sentences into texts.
    """

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into sentences at newlines and at whitespace after ``.``, ``!`` or ``?``."""
        code_points, offsets = texts_to_code_points(texts)
        codes = np.insert(_CHAR_CODES(code_points), offsets[1:], _BREAK)
        is_letter = codes > _BREAK
        separators = np.flatnonzero(~is_letter & (codes >= _SPACE))
        token_ends = np.cumsum(is_letter, dtype=np.int32)[separators]
        ends_sentence = (codes[separators] == _BREAK) | (codes[separators - 1] == _STOP)
        text_ids = ragged.segment_ids(
            np.searchsorted(separators, offsets + np.arange(len(offsets)))
        )

        end_tokens = _word_ends(np.diff(token_ends, prepend=0), text_ids)
        words = batches.pack(
            codes[is_letter], np.append(0, token_ends[end_tokens])
        ).dictionary_encode()
        runs = ragged.run_offsets(
            (np.cumsum(ends_sentence) - ends_sentence)[end_tokens]
        )
        starts_sentence = (
            np.arange(len(end_tokens)) - np.repeat(runs[:-1], np.diff(runs))
        ) % MAX_WORDS == 0
        packed_ids, _ = ragged.value_counts(
            np.cumsum(starts_sentence) << 32 | words.indices.to_numpy()
        )
        return cls(
            vocabulary=words.dictionary,
            words=packed_ids & 0xFFFFFFFF,
            offsets=ragged.run_offsets(packed_ids >> 32),
            text_offsets=np.searchsorted(
                text_ids[end_tokens[starts_sentence]], np.arange(len(offsets))
            ),
        )

    def words_of(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened word indices and offsets of the given sentences."""
        lengths = np.diff(self.offsets)[sentence_ids]
        indices = ragged.concat_ranges(self.offsets[sentence_ids], lengths)
        return self.words[indices], ragged.lengths_to_offsets(lengths)


def _encode_char(character: str) -> int:
    normalized = unicodedata.normalize("NFKC", character).lower()[0]
    if unicodedata.category(normalized)[0] in "LMN":
        return ord(normalized)
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    return _STOP if normalized in ".!?" else _IGNORED


_CHAR_CODES = CharacterLookupTable(_encode_char)


def _word_ends(token_lengths: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the index of each word's last token, skipping empty tokens and merging spaced letters."""
    token_indices = np.flatnonzero(token_lengths)
    is_single_char = token_lengths[token_indices] == 1
    runs = ragged.run_offsets(np.where(is_single_char, text_ids[token_indices], -1))
    word_continues = is_single_char & np.repeat(
        np.diff(runs) >= _MIN_SPACED_LETTERS, np.diff(runs)
    )
    word_continues[runs[1:] - 1] = False
    return token_indices[~word_continues]
