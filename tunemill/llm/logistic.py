"""Logistic regression on a small feature table that Spark has already aggregated."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    offset: float = 0,
) -> np.ndarray:
    """Fit coefficients to ``targets`` in [0, 1], weighted by ``counts`` and L2-regularised towards ``prior``.

    ``offset`` is added to all log-odds. Uses Newton's method with step halving, stopping once the step is negligible.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = offset + features @ coefficients
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + penalty / 2 * np.square(coefficients - prior).sum()

    fitted = prior.astype(float)
    while True:
        probs = sigmoid(offset + features @ fitted)
        gradient = features.T @ (counts * (probs - targets)) + penalty * (
            fitted - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(fitted)
        while np.abs(step).max() > 1e-9 and compute_loss(fitted - step) >= current_loss:
            step /= 2
        if not np.abs(step).max() > 1e-9:
            return fitted
        fitted -= step
