"""Logistic regression for small collected datasets, such as histograms and bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The row indices and values of a feature's nonzero entries.
SparseColumn = tuple[np.ndarray, np.ndarray]

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3
_MIN_CURVATURE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without risk of overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: Sequence[SparseColumn],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l1: float = 0.0,
    l2: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept fitted to ``targets`` in [0, 1], with row counts as ``sample_weights``.

    Uses coordinate descent with Newton steps, each clipped so that no row's log-odds change by more
    than 1. The intercept is not penalized.
    """
    intercept_column = (np.arange(len(targets)), np.ones(len(targets)))
    terms = [(intercept_column, 0.0, 0.0), *((feature, l1, l2) for feature in features)]
    weights = np.zeros(len(terms))
    log_odds = np.zeros(len(targets))
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights.copy()
        for index, ((rows, values), l1_penalty, l2_penalty) in enumerate(terms):
            predicted = sigmoid(log_odds[rows])
            weighted_values = sample_weights[rows] * values
            curvature = (weighted_values * values) @ (
                predicted * (1 - predicted)
            ) + _MIN_CURVATURE
            newton_numerator = curvature * weights[index] - weighted_values @ (
                predicted - targets[rows]
            )
            step = (
                np.sign(newton_numerator)
                * max(abs(newton_numerator) - l1_penalty, 0.0)
                / (curvature + l2_penalty)
                - weights[index]
            )
            if step:
                step /= max(1.0, abs(step) * np.abs(values).max(initial=0.0))
                weights[index] += step
                log_odds[rows] += step * values
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights[1:], float(weights[0])
