"""The win model: L2-regularised logistic regression, with many fits trained in one batch.

A fit minimises ``c`` times the summed log loss plus half the sum of the squared feature weights.
The intercept is not penalised.

Tuning ``c`` takes about fifty fits. With ``pyspark.ml`` each would make its own hundred or so
passes over the training rows. There are few features, so Newton's method is affordable instead: it
reaches the exact optimum in about seven iterations, and tasks sum the gradients and Hessians of all
fits in the same pass. Nearly identical trial coefficients are deduplicated across fits and
evaluated once. With more rows, ``c`` has less effect and more fits share an evaluation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import double_literal
from hoopcast.functions.scoring import PROBABILITY_FLOOR, logistic
from hoopcast.operators.blocks import FeatureBlock, FeatureBlocks
from hoopcast.operators.scaling import Scaler

MAX_PASSES = 200

# A fit has converged once a step's predicted decrease is below this fraction of the objective.
# That step is still applied, and quadratic convergence squares the remaining error.
TOLERANCE = 1e-10

# A step with predicted relative decrease d leaves a residual error above this times d squared,
# so a fit's next trial point may deviate by that much without slowing convergence.
STEP_ERROR = 0.001

# With at least this many fits, it is cheaper to compute pairwise feature products once for all.
MIN_FITS_TO_SHARE_PRODUCTS = 4


class MissingFeatureError(ValueError):
    """Raised when a feature is still null in some training rows after imputation."""


@dataclass(frozen=True)
class WinModel:
    """A fitted model with everything needed for scoring.

    Attributes:
        scaler: The ordered features and their scaling ranges.
        weights: The weight of each scaled feature.
        intercept: The log odds when all scaled features are 0.
        c: The inverse regularisation strength of the fit.
        feature_means: Each unscaled feature's mean over the training rows.
        train_rows: The number of training rows.
    """

    scaler: Scaler
    weights: tuple[float, ...]
    intercept: float
    c: float
    feature_means: tuple[float, ...]
    train_rows: int

    @property
    def probability(self) -> str:
        """SQL for team 1's win probability from unscaled features; null if any feature is null."""
        weighted_features = zip(self.weights, self.scaler.ranges)
        terms = (
            f"{double_literal(weight)} * {feature.scaled}"
            for weight, feature in weighted_features
        )
        return logistic(" + ".join([double_literal(self.intercept), *terms]))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``pred``, the probability that team 1 wins."""
        return features.selectExpr("*", f"{self.probability} AS pred")

    def contributions(self, features: DataFrame, *kept: str) -> DataFrame:
        """Return each feature's log-odds contribution per row, relative to the training mean."""
        struct_exprs = (
            f"struct('{bounds.feature}' AS feature, double({bounds.feature}) AS feature_value, "
            f"({bounds.feature} - {double_literal(mean)}) * {double_literal(weight / bounds.width)} AS contribution)"
            for bounds, weight, mean in zip(
                self.scaler.ranges, self.weights, self.feature_means
            )
        )
        return features.selectExpr(*kept, f"inline(array({', '.join(struct_exprs)}))")


class FitSpec(NamedTuple):
    """The scaled features, training segments and inverse regularisation strength of one fit."""

    scaler: Scaler
    segments: frozenset[int]
    c: float


def validate_no_missing_features(blocks: FeatureBlocks) -> None:
    """Raise ``MissingFeatureError`` listing any features that are null in a training row."""
    if missing := blocks.incomplete_features(blocks.segments, blocks.features):
        raise MissingFeatureError(
            f"cannot fit: no value for a whole training season in {', '.join(missing)}"
        )


def fit_models(blocks: FeatureBlocks, specs: Sequence[FitSpec]) -> list[WinModel]:
    """Fit one model per spec, sharing passes over the data. Each spec must have training rows."""
    fits = [_NewtonFit(spec) for spec in specs]
    for _ in range(MAX_PASSES):
        active_fits = [fit for fit in fits if not fit.done]
        if not active_fits:
            return [fit.model(blocks) for fit in fits]
        _deduplicate_trial_points(active_fits)
        points = [
            _EvaluationPoint(fit.problem.scaler, fit.problem.segments, fit.trial)
            for fit in active_fits
        ]
        sums = blocks.sum_over(partial(_compute_derivatives_per_point, points))
        for index, fit in enumerate(active_fits):
            fit.advance(sums[index])
    raise RuntimeError(f"the win model has not converged after {MAX_PASSES} passes")


def evaluate_models(
    blocks: FeatureBlocks, model_segments: Sequence[tuple[WinModel, int]]
) -> list[tuple[float, float]]:
    """Compute each model's accuracy and mean log loss on its segment, in a single pass."""
    if not model_segments:
        return []
    points = [
        _EvaluationPoint(
            model.scaler,
            frozenset([segment]),
            np.array([model.intercept, *model.weights]),
        )
        for model, segment in model_segments
    ]
    sums = blocks.sum_over(partial(_compute_scores_per_point, points))
    mean_scores = (
        sums[index] / blocks.row_count(point.segments)
        for index, point in enumerate(points)
    )
    return [tuple(scores.tolist()) for scores in mean_scores]


class _EvaluationPoint(NamedTuple):
    """Coefficients, intercept first, to evaluate on the rows of the given segments."""

    scaler: Scaler
    segments: frozenset[int]
    coefficients: np.ndarray


class _NewtonFit:
    """Newton solver for one fit. Backtracks by halving any step that increases the objective."""

    def __init__(self, spec: FitSpec) -> None:
        self.problem = spec
        self.penalty = np.array([0.0] + [1.0] * len(spec.scaler.ranges))
        self.best = self.trial = np.zeros_like(self.penalty)
        self.best_objective = np.inf
        self.hessian = np.diag(self.penalty)
        self.leeway = 0.0
        self.done = False

    def may_follow(self, other: _NewtonFit) -> bool:
        if other.problem.scaler != self.problem.scaler:
            return False
        delta = other.trial - self.trial
        return delta @ self.hessian @ delta < self.leeway

    def advance(self, sums: np.ndarray) -> None:
        size = len(self.trial)
        loss, gradient, upper_triangle = np.split(self.problem.c * sums, [1, 1 + size])
        objective = loss[0] + self.penalty @ self.trial**2 / 2
        if objective > self.best_objective * (1 + TOLERANCE):
            self.trial, self.leeway = (self.best + self.trial) / 2, 0.0
            return
        gradient = gradient + self.penalty * self.trial
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = hessian.T[np.triu_indices(size)] = (
            upper_triangle
        )
        self.hessian = hessian + np.diag(self.penalty)
        step = np.linalg.solve(self.hessian, gradient)
        relative_decrease = gradient @ step / objective
        self.best, self.best_objective = self.trial, objective
        self.trial = self.trial - step
        self.leeway = objective * max(
            STEP_ERROR * relative_decrease**2, TOLERANCE / 100
        )
        self.done = relative_decrease <= TOLERANCE

    def model(self, blocks: FeatureBlocks) -> WinModel:
        scaler, segments, c = self.problem
        intercept, *weights = self.trial.tolist()
        means = tuple(blocks.mean(segments, name) for name in scaler.features)
        return WinModel(
            scaler, tuple(weights), intercept, c, means, blocks.row_count(segments)
        )


def _deduplicate_trial_points(fits: Sequence[_NewtonFit]) -> None:
    """Replace each fit's trial point with an earlier fit's, if one is within its tolerance."""
    representatives = []
    for fit in fits:
        if representative := next(filter(fit.may_follow, representatives), None):
            fit.trial = representative.trial
        else:
            representatives.append(fit)


def _compute_derivatives_per_point(
    points: Sequence[_EvaluationPoint], block: FeatureBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``_loss_and_derivatives`` for each point that covers the block, in its own scale."""
    for point_indices, scaling_matrices, sums in _evaluate_points(
        _loss_and_derivatives, points, block
    ):
        size = scaling_matrices.shape[1]
        losses, gradients, upper_triangles = np.split(sums, [1, 1 + size], axis=1)
        rows, columns = np.triu_indices(size)
        hessians = np.empty_like(scaling_matrices)
        hessians[:, rows, columns] = hessians[:, columns, rows] = upper_triangles
        hessians = scaling_matrices @ hessians @ scaling_matrices.mT
        gradients = np.einsum("pij,pj->pi", scaling_matrices, gradients)
        yield from zip(
            point_indices, np.hstack([losses, gradients, hessians[:, rows, columns]])
        )


def _compute_scores_per_point(
    points: Sequence[_EvaluationPoint], block: FeatureBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``_compute_correct_and_loss`` for each point that covers the block."""
    for point_indices, _, sums in _evaluate_points(
        _compute_correct_and_loss, points, block
    ):
        yield from zip(point_indices, sums)


def _evaluate_points(
    eval_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    points: Sequence[_EvaluationPoint],
    block: FeatureBlock,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Evaluate the points that cover the block, batching those with the same features.

    Scaling is linear, so it is applied to each point's coefficients instead of to the rows. Rows
    are only shifted to a minimum of 0, which keeps a constant feature exactly 0 in any scale.
    Yields the point indices, their scaling matrices, and the sums over the shifted rows.
    """
    indices_by_features = defaultdict(list)
    for index, point in enumerate(points):
        if block.segment in point.segments:
            indices_by_features[tuple(point.scaler.features)].append(index)
    for features, point_indices in indices_by_features.items():
        design = np.array(
            [np.ones_like(block.labels), *(block.columns[name] for name in features)]
        )
        lows = design[1:].min(axis=1)
        design[1:] -= lows[:, np.newaxis]
        get_scaling_matrix = cache(partial(_build_scaling_matrix, lows))
        scaling_matrices = np.array(
            [get_scaling_matrix(points[index].scaler) for index in point_indices]
        )
        coefficients = [points[index].coefficients for index in point_indices]
        unscaled_coefs = np.einsum("pi,pij->pj", coefficients, scaling_matrices)
        unique_coefs, inverse_indices = np.unique(
            unscaled_coefs, axis=0, return_inverse=True
        )
        yield point_indices, scaling_matrices, eval_fn(
            unique_coefs, design, block.labels
        )[inverse_indices.ravel()]


def _build_scaling_matrix(lows: np.ndarray, scaler: Scaler) -> np.ndarray:
    """Build the matrix that maps ``[1, features - lows]`` to ``[1, scaled features]``."""
    minima, widths = np.array(
        [(bounds.min_value, bounds.width) for bounds in scaler.ranges]
    ).T
    matrix = np.diag([1.0, *(1 / widths)])
    matrix[1:, 0] = (lows - minima) / widths
    return matrix


def _loss_and_derivatives(
    coefficients: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the summed loss, gradient and Hessian upper triangle for each coefficient vector."""
    signed_design = design * (1 - 2 * labels)
    true_class_probs = _sigmoid_of_negated_inplace(coefficients @ signed_design)
    with np.errstate(divide="ignore"):
        losses = -np.log(true_class_probs).sum(axis=1)
    error_probs = 1 - true_class_probs
    gradients = error_probs @ signed_design.T
    variances = np.multiply(true_class_probs, error_probs, out=true_class_probs)

    if len(coefficients) >= MIN_FITS_TO_SHARE_PRODUCTS:
        products = (
            feature_values * design[index:]
            for index, feature_values in enumerate(design)
        )
        hessians = np.hstack([variances @ product.T for product in products])
    else:
        rows, columns = np.triu_indices(len(design))
        weighted_designs = (design * std_devs for std_devs in np.sqrt(variances))
        hessians = np.array(
            [(matrix @ matrix.T)[rows, columns] for matrix in weighted_designs]
        )
    return np.column_stack([losses, gradients, hessians])


def _compute_correct_and_loss(
    coefficients: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the correct prediction count and summed clipped loss for each coefficient vector."""
    log_odds = coefficients @ design
    num_correct = ((log_odds > 0) == (labels == 1)).sum(axis=1)
    true_class_probs = _sigmoid_of_negated_inplace(log_odds * (1 - 2 * labels))
    return np.column_stack(
        [
            num_correct,
            -np.log(np.maximum(true_class_probs, PROBABILITY_FLOOR)).sum(axis=1),
        ]
    )


def _sigmoid_of_negated_inplace(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(values))`` in place, as these are the largest arrays in a pass."""
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.reciprocal(values, out=values)
