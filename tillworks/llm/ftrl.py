"""Sparse multinomial logistic regression trained with FTRL-Proximal (follow-the-regularised-leader).

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillworks.llm import ragged
from tillworks.llm.training import log_softmax


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format, with ``features`` as the column indices."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        terms = weights.take(self.features, axis=0) * self.values[:, None]
        return ragged.reduce_segments(np.add, terms, self.offsets)

    def normalised(self) -> Self:
        """Return the rows scaled to unit L2 norm."""
        norms = np.sqrt(ragged.reduce_segments(np.add, self.values**2, self.offsets))
        scaled = self.values / np.repeat(norms, np.diff(self.offsets))
        return type(self)(self.features, scaled, self.offsets)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL optimizer with per-feature learning rates and elastic-net (L1 and L2) penalties.

    The state is an array of shape (2, n_features, n_classes), initialised to zeros. It holds the
    adjusted gradient sums and the sums of squared gradients.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.05
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from a state. Gradient sums within the L1 threshold give exactly 0."""
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def step(self, state: np.ndarray, batch: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, for only the features present in the mini-batch."""
        active, inverse = np.unique(batch.features, return_inverse=True)
        weights = self.weights(state[:, active])
        errors = np.exp(
            log_softmax(SparseRows(inverse, batch.values, batch.offsets).times(weights))
        )
        errors[np.arange(len(labels)), labels] -= 1
        terms = errors[ragged.segment_ids(batch.offsets)].T * batch.values
        gradient = np.stack([np.bincount(inverse, term) for term in terms], axis=1)

        squared_sums = state[1, active]
        sigma = (
            np.sqrt(squared_sums + gradient**2) - np.sqrt(squared_sums)
        ) / self.rate
        state[0, active] += gradient - sigma * weights
        state[1, active] += gradient**2
