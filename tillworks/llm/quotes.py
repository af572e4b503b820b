"""Parsing of messages into unquoted body text and passages at each ``>`` quote level."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tillworks.llm import batches

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_CODE_FENCE = re.compile(r" {0,3}(?:```|~~~)")
# Matches the end of an attribution line ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb[^:]*|a écrit ?|escribió):\s*$")
_SENTENCE_ENDS = ".!?"

_BATCH_BYTES = 2**20
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "passage": pa.int64(), "weight": pa.int32()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"body": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def parse_quotes(text: Column | str) -> Column:
    """Parse a message into a struct of ``body`` and ``passages``; see ``split_message``."""

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_message(text or "") for text in texts.to_pylist()],
            _PARSED_MESSAGE_TYPE,
        )

    return_schema = (
        "body string, passages array<struct<level: int, passage: long, weight: int>>"
    )
    return batches.map_texts(parse_batch, text, return_schema, _BATCH_BYTES)


def split_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted body and the quote level, hash and length of each distinct passage.

    Unquoted passages have level 0. Both lines and sentences count as passages, so a quote still
    matches after being truncated or rewrapped. Case, whitespace and Unicode form are normalised
    before hashing.
    """
    body, passages = [], set()
    for level, block in groupby(
        _remove_attributions(list(_lines_with_quote_levels(text))), itemgetter(0)
    ):
        lines = [line for _, line in block]
        if not level:
            body += lines
        passages.update(
            (level, xxhash.xxh3_64_intdigest(passage.encode()) >> 1, len(passage))
            for passage in _extract_passages(lines)
        )
    return "\n".join(body).strip("\r\n"), sorted(passages)


def _lines_with_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content. Inside unquoted code fences, ``>`` is literal."""
    in_code_block = False
    for line in text.split("\n"):
        in_code_block ^= bool(_CODE_FENCE.match(line))
        quote_prefix = "" if in_code_block else _QUOTE_MARKS.match(line)[0]
        yield quote_prefix.count(">"), line[len(quote_prefix) :]


def _remove_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    retained_lines, next_level = [], 0
    for level, line in reversed(lines):
        if next_level <= level or not _ATTRIBUTION.search(line):
            retained_lines.append((level, line))
        if level or line.strip():
            next_level = level
    return retained_lines[::-1]


def _extract_passages(lines: list[str]) -> set[str]:
    non_blank_lines = list(filter(None, map(_normalise_line, lines)))
    sentences = " ".join(non_blank_lines)
    for terminator in _SENTENCE_ENDS:
        sentences = sentences.replace(f"{terminator} ", f"{terminator}\n")
    return {*non_blank_lines, *sentences.split("\n")} - {""}


def _normalise_line(line: str) -> str:
    """Apply NFKC normalisation and case folding, and collapse whitespace.

    The ASCII space is the only printable whitespace, so most lines can skip the split and join.
    """
    folded = unicodedata.normalize("NFKC", line).casefold().strip()
    return (
        folded
        if folded.isprintable() and "  " not in folded
        else " ".join(folded.split())
    )
