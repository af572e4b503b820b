"""Per-bucket fitting of interpolation weights by expectation-maximisation (EM).

A token's contribution to the weights depends only on the ratios between its estimates. These ratios
are quantised to a logarithmic grid and counted. This uses every token while bounding the number of
grid cells per bucket, so all EM iterations for a bucket run in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged

MAX_ORDER = 5
CELLS_SCHEMA = "bucket long, cell long, tokens long"

# Each order has one bucket per bit length of the context count.
_BUCKETS_PER_ORDER = 64

# A cell packs one level per estimate: its grid steps below the maximum, or a sentinel for 0.
_LEVEL_BITS = 7
_ZERO_LEVEL = 2**_LEVEL_BITS - 1
_STEPS_PER_OCTAVE = 2
# Estimates more than this many steps below the maximum are treated as 0.
_NEGLIGIBLE_LEVEL = 24 * _STEPS_PER_OCTAVE

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def assign_buckets(order: int, context_counts: np.ndarray) -> np.ndarray:
    """Return bucket ids for tokens whose longest observed context is at this n-gram order."""
    return order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1]


def count_tokens_by_cell(
    estimates: np.ndarray, buckets: np.ndarray, token_mask: np.ndarray
) -> pa.Table:
    """Quantise each token's column of ``estimates`` and count tokens by bucket and grid cell."""
    keys = buckets.astype(np.int64)
    max_estimates = estimates.max(axis=0)
    for estimate in estimates[::-1]:
        with np.errstate(divide="ignore"):
            levels = np.rint(-_STEPS_PER_OCTAVE * np.log2(estimate / max_estimates))
        levels[levels > _NEGLIGIBLE_LEVEL] = _ZERO_LEVEL
        keys = keys << _LEVEL_BITS | levels.astype(np.int64)
    distinct_keys, token_counts = ragged.value_counts(keys[token_mask])
    bucket, cell = np.divmod(distinct_keys, 1 << _LEVEL_BITS * len(estimates))
    return pa.table({"bucket": bucket, "cell": cell, "tokens": token_counts})


def learn_weights(cells: DataFrame, order: int) -> np.ndarray:
    """Fit a weight row per bucket, uniform component first. Empty buckets get equal weights."""

    def fit_bucket(bucket_cells: pa.Table) -> pa.Table:
        return _fit_bucket_weights(bucket_cells, order)

    fitted_weights = (
        cells.groupBy("bucket", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    weights = np.array(
        [
            _uniform_weights(bucket, order)
            for bucket in range((order + 1) * _BUCKETS_PER_ORDER)
        ]
    )
    for bucket, bucket_weights in fitted_weights.collect():
        weights[bucket] = bucket_weights
    return weights


def maximise_likelihood(
    estimates: np.ndarray, token_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM, weighting each column of ``estimates`` by ``token_counts``.

    The ``prior`` adds a pseudo-count of one token, so no usable estimate gets zero weight.
    """
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * (estimates @ (token_counts / (weights @ estimates)))
        weights, previous_weights = (expected_counts + prior) / (
            token_counts.sum() + 1
        ), weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _fit_bucket_weights(cells: pa.Table, order: int) -> pa.Table:
    cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
    shifts = _LEVEL_BITS * np.arange(order + 1)[:, None]
    levels = cells["cell"].to_numpy() >> shifts & _ZERO_LEVEL
    estimates = np.where(levels == _ZERO_LEVEL, 0, 2.0 ** (-levels / _STEPS_PER_OCTAVE))
    weights = maximise_likelihood(
        estimates, cells["tokens"].to_numpy(), _uniform_weights(bucket, order)
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for estimates whose context is observed in the bucket, 0 for others."""
    is_usable = np.arange(order + 1) <= bucket // _BUCKETS_PER_ORDER
    return is_usable / is_usable.sum()
