"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels".

Word similarity is based on shared subsequences, each down-weighted for every character it skips.
This makes the kernel robust to inserted, repeated and deleted letters.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillworks.llm import batches, ragged

_WORD_START, _WORD_END = 1, 2
# Each occurrence is bit-packed into one integer: subsequence hash, word index and skip count.
_WORD_BITS, _SKIP_BITS = 20, 4
# Bytes of word data compared per batch.
_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class Spectrum:
    """L2-normalised feature vectors of ``n_words`` words.

    Stored as an inverted index from subsequence hash to word indices and weights.
    """

    n_words: int
    subsequences: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of ``length`` characters, including word boundary markers.

    A subsequence may skip up to ``max_skips`` characters, and each skip multiplies its weight by
    ``decay``. The cosine similarity of two words' weighted counts is raised to the power ``degree``
    to suppress chance matches.
    """

    length: int = 3
    max_skips: int = 3
    decay: float = 0.7
    degree: int = 2

    def __post_init__(self) -> None:
        if self.length < 2 or not 0 <= self.max_skips < 2**_SKIP_BITS:
            raise ValueError(f"The length or the skips are out of range: {self}")

    def spectrum(self, words: pa.Array) -> Spectrum:
        """Compute the feature vectors of UTF-32 words. Cost is proportional to their length."""
        occurrences = np.sort(self._occurrences(words))
        runs = ragged.run_offsets(occurrences >> _SKIP_BITS)
        decays = self.decay ** np.arange(2.0**_SKIP_BITS)
        weights = ragged.reduce_segments(
            np.add, decays[occurrences & 2**_SKIP_BITS - 1], runs
        )
        packed_keys = occurrences[runs[:-1]] >> _SKIP_BITS
        word_ids = packed_keys & 2**_WORD_BITS - 1
        hashes = packed_keys >> _WORD_BITS
        weights /= np.sqrt(np.bincount(word_ids, weights**2))[word_ids]
        offsets = ragged.run_offsets(hashes)
        return Spectrum(len(words), hashes[offsets[:-1]], offsets, word_ids, weights)

    def matrix(self, words: pa.Array, reference: Spectrum) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the words in ``reference``."""
        query = self.spectrum(words)
        indices = np.repeat(
            ragged.find_sorted(reference.subsequences, query.subsequences),
            np.diff(query.offsets),
        )
        n_matches = np.append(np.diff(reference.offsets), 0)[indices]
        matches = ragged.concat_ranges(reference.offsets[indices], n_matches)
        cosines = np.bincount(
            np.repeat(query.words * reference.n_words, n_matches)
            + reference.words[matches],
            np.repeat(query.weights, n_matches) * reference.weights[matches],
            minlength=query.n_words * reference.n_words,
        )
        return cosines.reshape(query.n_words, reference.n_words) ** self.degree

    def project(
        self, words: pa.Array, reference: Spectrum, projection: np.ndarray
    ) -> np.ndarray:
        """Compute ``matrix(words, reference) @ projection`` in batches to bound memory use."""
        results = np.empty((len(words), *projection.shape[1:]))
        for batch_slice in batches.iter_batch_slices(words, _BATCH_BYTES):
            results[batch_slice] = (
                self.matrix(words[batch_slice], reference) @ projection
            )
        return results

    def _occurrences(self, words: pa.Array) -> np.ndarray:
        code_points, offsets = batches.unpack(words, np.int32)
        boundary_markers = np.tile([_WORD_START, _WORD_END], len(words))
        padded = np.insert(code_points, offsets.repeat(2)[1:-1], boundary_markers)
        char_hashes = ragged.mix64(padded.astype(np.uint64))
        offsets = offsets + 2 * np.arange(len(offsets))
        word_ids = ragged.segment_ids(offsets)
        remaining_chars = offsets[word_ids + 1] - np.arange(len(char_hashes))

        occurrences = []
        for skips in range(self.max_skips + 1):
            max_distance = self.length - 1 + skips
            starts = np.flatnonzero(remaining_chars > max_distance)
            low_bits = word_ids[starts] << _SKIP_BITS | skips
            for inner_distances in combinations(
                range(1, max_distance), self.length - 2
            ):
                hashes = char_hashes[starts]
                for distance in (*inner_distances, max_distance):
                    hashes = hashes * ragged.HASH_STEP + char_hashes[distance:][starts]
                occurrences.append(
                    hashes.view(np.int64) & -(2 ** (_WORD_BITS + _SKIP_BITS)) | low_bits
                )
        return np.concatenate(occurrences)
