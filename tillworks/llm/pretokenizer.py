r"""Vectorised byte-level pre-tokenization of a batch of texts.

Word boundaries match those of the regular expression

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends on only a few nearby characters, so array operations can replace the regex.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm import ragged
from tillworks.llm.characters import CharacterLookupTable, decode_code_points

# Suffixes that follow the apostrophe in English contractions.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
_SAMPLE_CHARS = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of the words in UTF-8 texts. Each special token is its own word."""
    special_starts, special_ends = _find_special_tokens(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True

    char_classes = _classify_bytes(data)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    _detach_last_spaces(is_start, is_hard_boundary, data, char_classes == _SPACE)
    _join_contractions(is_start, is_hard_boundary, data)
    is_start[
        ragged.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_start)


def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, sample_char in _SAMPLE_CHARS.items():
        if len(pre_tokenize(sample_char + character)) == 1:
            return char_class
    return _SPACE


_CHAR_CLASSES = CharacterLookupTable(_classify_char)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_classes = _CHAR_CLASSES(np.arange(128)).astype(np.uint8).tobytes()
    char_classes = np.frombuffer(
        bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
    char_classes[non_ascii] = _CHAR_CLASSES(decode_code_points(data[non_ascii]))[
        char_indices
    ]
    return char_classes


def _detach_last_spaces(
    is_start: np.ndarray,
    is_hard_boundary: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; an ASCII space prefixes the word."""
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True


def _join_contractions(
    is_start: np.ndarray, is_hard_boundary: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching."""
    content = data.tobytes()
    present = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present)))
    text_bounds = pairwise(offsets.tolist()) if present else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(content, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
