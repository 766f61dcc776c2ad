"""Sparse logistic regression with an elastic-net penalty, for samples that fit in memory."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 200
_TOLERANCE = 1e-3

# Zero-weight features are revisited only at this interval; other sweeps update just the active set.
_FULL_SWEEP_EVERY = 10


class Feature(NamedTuple):
    """A feature column, stored as its non-zero `rows` and their `values`.

    If `sparse` is set, the feature's weight is L1-penalized and constrained to be non-negative.
    """

    rows: np.ndarray | slice
    values: np.ndarray
    sparse: bool


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit and return the feature weights using coordinate descent with damped Newton steps."""
    weights = np.zeros(len(features))
    margins = np.zeros(len(labels))
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        max_step = 0.0
        for feature_idx in (
            range(len(features)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows, values, sparse = features[feature_idx]
            probs = sigmoid(margins[rows])
            weighted_values = sample_weights[rows] * values
            gradient = (
                weighted_values @ (probs - labels[rows])
                + l2 * weights[feature_idx]
                + l1 * sparse
            )
            hessian = (weighted_values * values) @ (probs * (1 - probs)) + l2
            step = min(max(-gradient / hessian, -1.0), 1.0)
            if sparse:
                step = max(step, -weights[feature_idx])
            weights[feature_idx] += step
            margins[rows] += step * values
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < _TOLERANCE:
            break
    return weights
