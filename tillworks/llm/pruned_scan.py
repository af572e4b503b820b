"""Top-k inner product scan of a query block against a candidate block, with Cauchy-Schwarz pruning.

Rotation preserves inner products. After rotating onto the singular vectors, the leading components
dominate the inner product, and the remainder is bounded by the product of the two residual norms.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillworks.llm import ragged

NO_THRESHOLD = np.iinfo(np.int64).min

# Bounds are padded by this value squared times both norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-5
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 512, 1024
_WORKING_CELLS = 2**20


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, with ``sketches`` that give upper bounds on their inner products."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, rotation: np.ndarray, n_leading: int) -> Self:
        """Build vectors and sketches (leading rotated components, residual norm, tolerance)."""
        values = as_matrix(rows["vector"].combine_chunks(), len(rotation))
        rotated = values @ rotation
        norms = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, n_leading:], axis=1)
        sketches = np.column_stack(
            [rotated[:, :n_leading], residual_norms, _BOUND_TOLERANCE * norms]
        )
        return cls(
            rows["id"].to_numpy(), values, norms * (1 + _BOUND_TOLERANCE), sketches
        )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def scan_top_k(
    queries: Vectors, thresholds: np.ndarray, candidates: Vectors, k: int
) -> np.ndarray:
    """Return each query's top ``k`` matches that beat its threshold.

    The result has three rows: query index, score and candidate id. ``thresholds`` holds a score and
    an id per query, and is updated in place as better matches are found. Candidates must be sorted
    by descending norm. Candidates with the query's own id are excluded.
    """
    groups = np.array_split(
        np.arange(len(queries.ids)), len(queries.ids) // _QUERIES_AT_ONCE + 1
    )
    return np.hstack(
        [_scan_group(queries, group, thresholds, candidates, k) for group in groups]
    )


def _scan_group(
    queries: Vectors,
    active: np.ndarray,
    thresholds: np.ndarray,
    candidates: Vectors,
    k: int,
) -> np.ndarray:
    """Scan in batches of doubling size, so thresholds are set before many products are computed."""
    top_k, start = np.empty((3, 0), np.int64), 0
    while start < len(candidates.ids) and len(active):
        stop = start + min(max(start, k + 1), _CANDIDATES_AT_ONCE)
        active = active[
            queries.lengths[active] * candidates.lengths[start] >= thresholds[0, active]
        ]
        bounds = queries.sketches[active] @ candidates.sketches[start:stop].T
        rows, columns = np.nonzero(bounds >= thresholds[0, active, None])
        query_rows = active[rows]
        ids = candidates.ids[start + columns]

        may_qualify = _beats_threshold(
            np.floor(bounds[rows, columns]), ids, thresholds[:, query_rows]
        )
        unpruned = np.flatnonzero(may_qualify & (ids != queries.ids[query_rows]))
        query_rows = query_rows[unpruned]
        ids = ids[unpruned]
        candidate_rows = start + columns[unpruned]
        scores = exact_products(
            queries.values, query_rows, candidates.values, candidate_rows
        )
        matches = np.stack([query_rows, scores, ids])[
            :, _beats_threshold(scores, ids, thresholds[:, query_rows])
        ]
        top_k = _keep_top_k(np.hstack([top_k, matches]), thresholds, k)
        start = stop
    return top_k


def exact_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the exact integer inner products of the given row pairs."""
    products = np.empty(len(left_rows), np.int64)
    for batch in ragged.batch_slices(
        np.full(len(left_rows), left.shape[1]), _WORKING_CELLS
    ):
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products


def _beats_threshold(
    scores: np.ndarray, ids: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return (scores > thresholds[0]) | (scores == thresholds[0]) & (ids < thresholds[1])


def _keep_top_k(matches: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top ``k`` matches and set its threshold to the k-th match."""
    matches = matches[:, np.lexsort((matches[2], -matches[1], matches[0]))]
    query_offsets = ragged.run_offsets(matches[0])
    ranks = np.arange(matches.shape[1]) - np.repeat(
        query_offsets[:-1], np.diff(query_offsets)
    )
    kth_matches = matches[:, ranks == k - 1]
    thresholds[:, kth_matches[0]] = kth_matches[1:]
    return matches[:, ranks < k]
