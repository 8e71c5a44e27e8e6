"""Cross-validated grid search over the regularisation parameter ``c``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopcast.operators.blocks import FeatureBlocks
from hoopcast.operators.logistic import FitSpec, WinModel, fit_models, evaluate_models
from hoopcast.operators.ordering import with_distributed_ntile
from hoopcast.schemas import GAME_KEY, TOURNEY


class FoldScore(NamedTuple):
    """Metrics for one ``c`` on one held-out fold; None if the training or test set is empty."""

    c_index: int
    fold: int
    c: float
    train_rows: int
    test_rows: int
    accuracy: float | None
    log_loss: float | None

    @property
    def is_scored(self) -> bool:
        """Whether both the training and test sets were non-empty."""
        return self.accuracy is not None


FOLD_SCORE_SCHEMA = (
    "c_index int, fold int, c double, train_rows bigint, test_rows bigint, accuracy double, "
    "log_loss double"
)


@dataclass(frozen=True)
class GridSearchResult:
    """The held-out scores for each value of ``c``, and its model refitted on all folds."""

    scores: list[FoldScore]
    refits: list[WinModel]

    def best_model(self, metric: str = "accuracy") -> WinModel:
        """Return the refit with the best mean held-out ``metric``; ties go to the smallest ``c``."""

        def selection_key(model: WinModel) -> tuple[float, float]:
            fold_scores = [
                score for score in self.scores if score.c == model.c and score.is_scored
            ]
            values = [
                score.accuracy if metric == "accuracy" else -score.log_loss
                for score in fold_scores
            ]
            return fmean(values or [0.0]), -model.c

        return max(self.refits, key=selection_key)


def assign_folds(games: DataFrame, folds: int) -> DataFrame:
    """Return the game keys with a ``fold`` column that splits them into equal, contiguous folds.

    Games are ordered by season, tournaments first. Both team perspectives of a game share its fold,
    so every fold has balanced labels and no mirrored row leaks from training into the test set.
    """
    game_keys = games.selectExpr(*GAME_KEY, f"phase != '{TOURNEY}' AS is_regular")
    sort_cols = ["season", "is_regular", "day_num", "w_team_id", "l_team_id"]
    return with_distributed_ntile(game_keys, sort_cols, folds, "fold").drop(
        "is_regular"
    )


def cross_validate(
    blocks: FeatureBlocks, c_grid: Sequence[float], folds: int
) -> GridSearchResult:
    """Fit and evaluate every ``c`` on every fold of ``blocks``, with one scaler for all folds.

    The refits are trained in the same passes over the data, which is cheaper than scanning it again
    for the best ``c`` alone.
    """
    nonempty_folds = blocks.segments
    trials = [
        (c, fold)
        for c in c_grid
        for fold in sorted(nonempty_folds)
        if nonempty_folds - {fold}
    ]
    models = []
    if nonempty_folds:
        scaler = blocks.scaler(nonempty_folds, blocks.features)
        fit_specs = [FitSpec(scaler, nonempty_folds - {fold}, c) for c, fold in trials]
        models = fit_models(
            blocks, fit_specs + [FitSpec(scaler, nonempty_folds, c) for c in c_grid]
        )
    model_fold_pairs = [(model, fold) for model, (_, fold) in zip(models, trials)]
    metrics_by_trial = dict(zip(trials, evaluate_models(blocks, model_fold_pairs)))
    scores = [
        FoldScore(
            c_index,
            fold,
            c,
            blocks.row_count(nonempty_folds - {fold}),
            blocks.row_count({fold}),
            *metrics_by_trial.get((c, fold), (None, None)),
        )
        for c_index, c in enumerate(c_grid)
        for fold in range(folds)
    ]
    return GridSearchResult(scores, models[len(trials) :])
