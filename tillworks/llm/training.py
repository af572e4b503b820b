"""Shared classifier training utilities: stratified sampling and temperature scaling."""

from collections.abc import Mapping
from itertools import chain
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

MAX_LABELS = 256
# Number of shards per sample. Fixed so that training produces the same model on any cluster.
NUM_SHARDS = 8

_DRAW_RANGE = 2**48
# Rows are prefiltered to this multiple of the per-label limit before the shuffle that enforces it.
_OVERSAMPLING_FACTOR = 1.25
_TEMPERATURES = np.geomspace(1 / 32, 32, 201)


def label_counts(examples: DataFrame) -> dict[Any, int]:
    """Return the row count for each non-null ``label``, sorted by label."""
    counts_df = examples.filter("label IS NOT NULL").groupBy("label").count()
    counts = dict(counts_df.orderBy("label").limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} distinct labels")
    return counts


def stratified_sample(
    examples: DataFrame, counts: Mapping[Any, int], per_label: int
) -> DataFrame:
    """Sample at most ``per_label`` rows per label, adding ``shard`` and a random sort key ``draw``.

    Sampling is deterministic: it depends only on row values, not on partitioning.
    """
    if per_label < NUM_SHARDS:
        raise ValueError(
            f"A sample needs room for at least {NUM_SHARDS} rows of each label"
        )
    label_count = create_map(*map(lit, chain(*counts.items())))[col("label")]
    row_number = F.row_number().over(
        Window.partitionBy("label", "shard").orderBy("draw")
    )
    return (
        examples.withColumn("draw", pmod(xxhash64(*examples.columns), _DRAW_RANGE))
        .filter(
            col("draw") < _DRAW_RANGE * _OVERSAMPLING_FACTOR * per_label / label_count
        )
        .withColumn("shard", col("draw") % NUM_SHARDS)
        .withColumn("place", row_number)
        .filter(col("place") <= per_label // NUM_SHARDS)
        .drop("place")
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of ``labels``, or 1 for empty input.

    Label smoothing allows for one error in the sample. Without it, a perfectly classified sample
    would push the probabilities to 0 and 1.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    smoothing = 1 / (n_rows + 1)
    targets = (1 - smoothing) * np.eye(n_classes)[labels] + smoothing / n_classes
    log_likelihoods = [(targets * log_softmax(logits / t)).sum() for t in _TEMPERATURES]
    return float(_TEMPERATURES[np.argmax(log_likelihoods)])
