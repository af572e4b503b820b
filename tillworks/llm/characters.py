"""Conversion of text to flat code point arrays, and vectorized character property lookups."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import batches, ragged


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.int32)


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string column to flat code points and offsets, treating nulls as empty."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return decode_code_points(batches.unpack(texts)[0]), ragged.lengths_to_offsets(
        lengths
    )


class CharacterLookupTable:
    """Maps arrays of code points to non-negative integers using a per-character function.

    Results are cached, so the function runs once per distinct character in each process.
    """

    def __init__(self, rule: Callable[[str], int]) -> None:
        self._rule = rule
        self._known = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._known[code_point] = self._rule(chr(code_point))
        return self._known.take(code_points)
