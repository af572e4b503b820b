"""Build the document-by-shingle incidence matrix and multiply its row blocks (panels)."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import batches, ragged
from tillworks.llm.word_blocks import WordBlock, ngram_keys

ROW_SCHEMA = (
    "n_shingles long, set_key binary, columns binary, prefix array<long>, anchor long"
)
LINK_SCHEMA = "set_key binary, root binary, n_links long"

# Dense multiplication is cheaper for a column that fills more than this fraction of a tile.
_DENSITY_THRESHOLD = 1 / 128
# Batch size for multiplication, in matrix cells or pairs of entries.
_WORKING_CELLS = 2**21


@dataclass(frozen=True)
class IncidenceMatrix:
    """A block's shingle sets in CSR format. ``places`` indexes into the sorted ``columns``."""

    columns: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: WordBlock, width: int) -> Self:
        """Build ``width``-word shingle sets. Shorter texts get one shingle, empty texts get none."""
        n_words = np.diff(block.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        ends = ragged.concat_ranges(block.offsets[1:] - n_shingles, n_shingles)
        shingles = ngram_keys(block.words, block.offsets, width)[ends]
        columns, indices = np.unique(shingles, return_inverse=True)
        cells, _ = ragged.value_counts(
            ragged.segment_ids(ragged.lengths_to_offsets(n_shingles)) << 32 | indices
        )
        offsets = np.searchsorted(cells, np.arange(len(block.offsets)) << 32)
        return cls(columns, cells & 0xFFFFFFFF, offsets)


def column_counts(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in a block and their document frequencies."""
    matrix = IncidenceMatrix.of(block, width)
    return matrix.columns, np.bincount(matrix.places)


def matrix_rows(
    block: WordBlock, totals: list[np.ndarray], width: int, threshold: Fraction
) -> pa.Table:
    """Return each document's matrix row, pruned to the entries that can contribute to a link.

    ``columns`` holds the shingles shared with another document, rarest first. A set of size n needs
    an overlap of ``threshold * n``, so a row with fewer shared shingles is left empty. Linked rows
    must share a shingle in ``prefix``, as the remaining suffix is shorter than that overlap.
    ``anchor`` is the minimum shingle hash, which similar rows usually share. ``set_key`` is a
    fingerprint of the row's size and columns.
    """
    matrix, (frequencies,) = IncidenceMatrix.of(block, width), totals
    sizes = np.diff(matrix.offsets)
    row_ids = ragged.segment_ids(matrix.offsets)
    is_shared = frequencies[matrix.places] > 1
    n_shared = ragged.reduce_segments(np.add, is_shared, matrix.offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_link = (sizes > 0) & (n_shared >= min_overlap)

    cells = np.flatnonzero(is_shared & can_link[row_ids])
    indices = matrix.places[cells]
    indices = indices[np.lexsort((frequencies[indices], row_ids[cells]))]
    columns = matrix.columns[indices].view(np.int64)
    offsets = ragged.lengths_to_offsets(n_shared * can_link)
    n_prefix = (n_shared - min_overlap + 1) * can_link
    prefixes = columns[ragged.concat_ranges(offsets[:-1], n_prefix)]
    return block.annotated(
        n_shingles=sizes,
        set_key=pc.if_else(
            can_link, _compute_fingerprints(columns, offsets, sizes), None
        ),
        columns=batches.pack(columns, offsets),
        prefix=batches.to_list_array(prefixes, ragged.lengths_to_offsets(n_prefix)),
        anchor=ragged.reduce_segments(np.minimum, columns, offsets),
    )


def _compute_fingerprints(
    columns: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Compute a 128-bit fingerprint of each row's columns and size."""
    hashes = columns.view(np.uint64)
    size_hashes = ragged.mix64(sizes.view(np.uint64))
    sums = ragged.reduce_segments(
        np.add, np.column_stack([hashes, ragged.mix64(hashes)]), offsets
    )
    return batches.pack(
        (sums + size_hashes[:, None]).ravel(), 2 * np.arange(len(offsets))
    )


@dataclass(frozen=True)
class Panel:
    """A block of matrix rows in CSC format. ``rows`` holds the row indices for each column."""

    sizes: np.ndarray
    copies: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> Self:
        """Build a panel from sets with ``columns``, ``n_shingles`` and ``copies`` fields."""
        entries, offsets = batches.unpack(sets.field("columns"), np.int64)
        order = np.argsort(entries)
        column_offsets = ragged.run_offsets(entries[order])
        return cls(
            sizes=sets.field("n_shingles").to_numpy(),
            copies=sets.field("copies").to_numpy(),
            columns=entries[order[column_offsets[:-1]]],
            rows=ragged.segment_ids(offsets)[order],
            offsets=column_offsets,
        )

    def entries(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened row indices and entry counts of the columns at ``indices``."""
        counts = self.offsets[indices + 1] - self.offsets[indices]
        return self.rows[ragged.concat_ranges(self.offsets[indices], counts)], counts

    def dense(self, indices: np.ndarray) -> np.ndarray:
        """Return the columns at ``indices`` as a dense binary matrix."""
        rows, counts = self.entries(indices)
        matrix = np.zeros((len(self.sizes), len(indices)), np.float32)
        matrix[rows, np.repeat(np.arange(len(indices)), counts)] = 1
        return matrix


def count_overlaps(left: Panel, right: Panel) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. compute ``left @ right.T``."""
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    right_idx = ragged.find_sorted(right.columns, left.columns)
    left_idx = np.flatnonzero(right_idx >= 0)
    right_idx = right_idx[left_idx]
    n_pairs = np.diff(left.offsets)[left_idx] * np.diff(right.offsets)[right_idx]
    is_dense = n_pairs > _DENSITY_THRESHOLD * counts.size

    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)
    for batch in ragged.batch_slices(
        np.full(len(dense), sum(counts.shape)), _WORKING_CELLS
    ):
        product = (
            left.dense(left_idx[dense[batch]]) @ right.dense(right_idx[dense[batch]]).T
        )
        counts += product.astype(np.int64)
    for batch in ragged.batch_slices(n_pairs[sparse], _WORKING_CELLS):
        left_rows, n_left = left.entries(left_idx[sparse[batch]])
        right_rows, n_right = right.entries(np.repeat(right_idx[sparse[batch]], n_left))
        cells = np.repeat(left_rows * counts.shape[1], n_right) + right_rows
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def compute_tile_links(
    left_sets: pa.StructArray, right_sets: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Find the links between two panels, or within one, and return one row per linked set.

    ``n_links`` counts the documents that a set links to in this tile, and ``root`` is the
    representative of its connected component. This preserves connectivity without emitting pairs.
    """
    left = Panel.of(left_sets)
    right = left if right_sets is None else Panel.of(right_sets)
    intersection = count_overlaps(left, right)
    union = left.sizes[:, None] + right.sizes - intersection
    is_link = intersection * threshold.denominator >= union * threshold.numerator

    if right_sets is None:
        np.fill_diagonal(is_link, False)
        keys = left_sets.field("set_key")
        n_links = is_link @ left.copies
    else:
        keys = pa.concat_arrays(
            [left_sets.field("set_key"), right_sets.field("set_key")]
        )
        n_links = np.concatenate([is_link @ right.copies, left.copies @ is_link])
    left_rows, right_rows = np.nonzero(is_link)
    roots = _find_component_roots(
        left_rows, right_rows + len(keys) - len(right.sizes), len(keys)
    )
    links = {"set_key": keys, "root": keys.take(roots), "n_links": n_links}
    return pa.record_batch(links).filter(n_links > 0)


def _find_component_roots(
    one: np.ndarray, other: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Find the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        one, other = roots[one], roots[other]
        one, other = one[one != other], other[one != other]
    return roots
