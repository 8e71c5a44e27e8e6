"""Logistic regression on a sparse matrix, with probabilities (soft labels) as targets."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

from hoopcast.llm.arrays import sigmoid

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one value per column."""
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalties: np.ndarray,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights that minimize cross-entropy plus a per-column L2 penalty, using L-BFGS.

    ``offsets`` are fixed baseline log odds added to each row's margin. The fit stops once a step
    improves the loss by no more than the tolerance, which is guaranteed as the loss is positive.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = offsets + features.times(weights)
        loss = (
            np.logaddexp(0, margin) - targets * margin
        ).sum() + penalties @ weights**2 / 2
        gradient_terms = features.value * (sigmoid(margin) - targets)[features.row]
        return (
            loss,
            np.bincount(features.column, gradient_terms, len(weights))
            + penalties * weights,
        )

    weights = np.zeros(len(penalties))
    loss, gradient = compute_loss_and_gradient(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-12:
            step /= 2
        weights += step
        if not loss - trial[0] > _TOLERANCE * max(loss, 1):
            return weights
        history.append((step, trial[1] - gradient))
        loss, gradient = trial


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that calibrate log odds to known labels (Platt, 1999).

    Both are regularized towards the identity transform, so a few labels have little effect and no
    labels leave the log odds unchanged.
    """
    dense_features = np.column_stack([log_odds, np.ones(len(log_odds))])
    features = SparseMatrix(
        *np.indices(dense_features.shape).reshape(2, -1),
        dense_features.ravel(),
        len(dense_features),
    )
    slope_delta, intercept = fit_logistic(
        features, labels, np.ones(2), offsets=log_odds
    )
    return 1 + slope_delta, intercept


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient``, using recent steps and gradient deltas."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
