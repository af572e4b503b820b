"""Kernel support vector machine (SVM) using the Nystroem approximation."""

import numpy as np

# Components with an eigenvalue at or below this fraction of the largest are dropped.
_MIN_EIGENVALUE = 1e-6
_MAX_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(12)
_TOLERANCE = 1e-7


def nystroem_map(gram: np.ndarray) -> np.ndarray:
    """Return the projection from kernel values against the landmarks to Nystroem features.

    Inner products of these features approximate the kernel.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > _MIN_EIGENVALUE * eigenvalues.max(initial=0)
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss by Newton's method in the primal. Return weights and bias.

    ``labels`` must be 1 or -1, and ``costs`` holds the per-sample loss weights.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        is_support = signed_features @ weights < 1
        weighted_support = signed_features[is_support].T * costs[is_support]
        hessian = np.eye(len(weights)) + weighted_support @ signed_features[is_support]
        direction = np.linalg.solve(hessian, weighted_support.sum(axis=1)) - weights
        if np.abs(direction).max() < _TOLERANCE:
            break
        weights = min(weights + _STEP_SIZES[:, None] * direction, key=objective)
    return weights[:-1], float(weights[-1])
