"""Gradient-boosted trees with monotonic constraints, flattened into arrays for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hoopcast.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training an ensemble."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.3
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees, stored in parallel arrays.

    A row goes to ``right`` if its ``feature`` exceeds the ``threshold``. A leaf is its own left and
    right child, so all rows can traverse all trees together in ``depth`` vectorised steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of the feature matrix."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[node], 1)
                > self.threshold[node]
            )
            node = np.where(goes_right, self.right[node], self.left[node])
        return sigmoid(self.base_log_odds + self.value[node].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a binary classifier to 0/1 labels using Newton boosting on the log loss.

    The score is non-decreasing in features with constraint 1 and non-increasing in features with
    constraint -1. With no training rows, every score is 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), params)
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), base_log_odds)
    roots = []
    for _ in range(params.trees):
        probs = sigmoid(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.add_tree(probs - labels, probs * (1 - probs))
    columns = (np.array(column) for column in zip(*builder.nodes))
    return TreeEnsemble(np.array(roots), *columns, params.depth, base_log_odds)


class _TreeBuilder:
    """Grows trees on binned features, storing each node as a tuple in ``TreeEnsemble`` field order."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        params: BoostingParams,
    ) -> None:
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._directions = monotone_constraints
        self._boosting = params
        self._cuts = [_cuts(column, params.bins) for column in features.T]
        self._bins = np.column_stack([*map(np.searchsorted, self._cuts, features.T)])
        self._cells = self._bins + params.bins * np.arange(len(monotone_constraints))

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each training row."""
        leaf_values = np.zeros(len(gradient))

        def build_node(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            step, _ = self._best_step(
                gradient[rows].sum(), hessian[rows].sum(), low, high
            )
            leaf_values[rows] = self._boosting.learning_rate * step
            self.nodes.append(
                (0, np.inf, node, node, self._boosting.learning_rate * step)
            )
            split = depth and self._best_split(
                rows, gradient[rows], hessian[rows], low, high
            )
            if split:
                feature, split_bin, midpoint = split
                # Under a monotonic constraint, no leaf of one subtree may exceed a leaf of the other.
                bounds = {
                    0: [(low, high), (low, high)],
                    1: [(low, midpoint), (midpoint, high)],
                    -1: [(midpoint, high), (low, midpoint)],
                }[self._directions[feature]]
                goes_right = self._bins[rows, feature] > split_bin
                left = build_node(rows[~goes_right], depth - 1, *bounds[0])
                right = build_node(rows[goes_right], depth - 1, *bounds[1])
                self.nodes[node] = (
                    feature,
                    self._cuts[feature][split_bin],
                    left,
                    right,
                    0.0,
                )
            return node

        build_node(np.arange(len(gradient)), self._boosting.depth, -np.inf, np.inf)
        return leaf_values

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature and bin with the highest gain, and the midpoint of the child steps."""
        shape = (len(self._directions), self._boosting.bins)
        flat_bins = self._cells[rows].ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(weights, shape[0]), shape[0] * shape[1]
            ).reshape(shape)
            for weights in (gradient, hessian, np.ones(len(rows)))
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left_step, left_gain = self._best_step(left_sums[0], left_sums[1], low, high)
        right_step, right_gain = self._best_step(
            right_sums[0], right_sums[1], low, high
        )
        is_valid = (
            np.minimum(left_sums[2], right_sums[2]) >= self._boosting.min_leaf_rows
        )
        is_valid &= self._directions[:, None] * (right_step - left_step) >= 0
        gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0.0)
        best = np.unravel_index(np.argmax(gain), shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gain[best] > 1e-9
            else None
        )

    def _best_step(self, gradient, hessian, low: float, high: float):
        """Return the Newton step clipped to the bounds, and the resulting loss reduction."""
        curvature = hessian + self._boosting.l2
        step = np.clip(-gradient / curvature, low, high)
        return step, -step * (gradient + curvature * step / 2)


def _cuts(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` thresholds midway between values, at quantiles and the widest gaps."""
    values = np.unique(column)
    gaps = np.arange(max(len(values) - 1, 0))
    if len(gaps) >= n_bins:
        widest = np.argsort(np.diff(values))[len(gaps) - n_bins // 4 :]
        quantiles = np.linspace(0, len(gaps) - 1, n_bins - 1 - len(widest)).astype(int)
        gaps = np.union1d(widest, quantiles)
    return (values[gaps] + values[gaps + 1]) / 2
