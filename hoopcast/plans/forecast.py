"""The main job: train the win model, then predict the requested matchups or a past tournament."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation

from hoopcast.functions.expressions import double_literal, to_columns
from hoopcast.functions.scoring import log_loss, strict_mean
from hoopcast.operators.logistic import WinModel
from hoopcast.operators.previews import slice_rows
from hoopcast.operators.quality import unusable_entries, unusable_requests
from hoopcast.operators.scaling import Scaler
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import run_concurrently, materialize
from hoopcast.settings import DEFAULTS, Settings
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.models import load_model, save_model
from hoopcast.sources.outputs import PREDICTION_OUTPUTS, write_predictions, write_report
from hoopcast.sources.results import Destination, OutputTransaction, committing

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
QUARANTINE_FOLDER = "set_aside"


@dataclass(frozen=True)
class ForecastResult:
    """The results of a forecast run.

    Attributes:
        model: The model used for scoring.
        scored: The scored rows, with their unscaled features and ``pred``.
        result: The predictions, or for a backtest a single row with the log loss.
        preview: A few predictions in deterministic order, numbered by ``place``.
    """

    model: WinModel
    scored: DataFrame
    result: DataFrame
    preview: DataFrame


def run_forecast(
    inputs: Inputs,
    output: Destination,
    settings: Settings = DEFAULTS,
    single_file: bool = False,
) -> ForecastResult:
    """Train on the seasons before ``settings.predict_season``, then predict that season.

    For the competition season, every valid request is scored and written as CSV to ``predictions``,
    or to ``predict.csv`` if ``single_file`` is set. For an earlier season, its tournament games are
    scored from both teams' perspectives and the log loss is reported instead. In both cases the
    model is saved and invalid input is quarantined under ``output``.

    A rerun replaces all outputs in one commit, so they always come from the same run. For the same
    reason, a backtest also removes any previous predictions.

    Raises:
        UnreadableInputError: If a CSV input lacks a header or has a line that cannot be read.
        MissingFeatureError: Before fitting, if a training feature is still null after imputation.
    """
    spark = inputs.spark
    season = settings.predict_season
    is_backtest = settings.is_backtest
    with committing(spark, output) as outputs:
        plan = FeaturePlan(inputs, settings)
        matchups = (
            plan.tournaments(range(season, season + 1))
            if is_backtest
            else plan.requests
        )
        model, features = plan.fit_for(matchups)
        log.info(
            "fitted the win model on %d rows with c = %g", model.train_rows, model.c
        )

        def predict() -> ForecastResult:
            scored_df = score(model, features, settings)
            if is_backtest:
                outputs.withdraw(*PREDICTION_OUTPUTS)
                return _build_backtest_result(model, scored_df, season)
            return _publish_predictions(model, scored_df, outputs, single_file)

        write_model = partial(save_model, spark, model, settings, outputs)
        quarantine = partial(
            _quarantine_invalid_input, inputs, outputs, with_requests=not is_backtest
        )
        return run_concurrently(spark, [predict, write_model, quarantine])[0]


def run_scoring(
    plan: FeaturePlan,
    model_folder: str,
    output_folder: str,
    features: DataFrame | None = None,
    single_file: bool = False,
) -> ForecastResult:
    """Score the requests with the model saved in ``model_folder`` and write ``predictions``.

    Settings that produce different features from those the model was trained on are rejected. Pass
    ``features`` to reuse precomputed request features.
    """
    model = load_model(plan.inputs.spark, plan.settings, model_folder)
    if features is None:
        features = materialize(plan.features(plan.requests))
    return _publish_predictions(
        model, score(model, features, plan.settings), output_folder, single_file
    )


def score(model: WinModel, features: DataFrame, settings: Settings) -> DataFrame:
    """Add ``pred``. In ``as_written`` mode, the scaler is refitted on the rows being scored."""
    if settings.as_written:
        model = replace(model, scaler=Scaler.fit(features, model.scaler.features))
    return model.predict(features)


def find_invalid_input(inputs: Inputs, with_requests: bool = True) -> DataFrame:
    """Return tournament entries and requests with malformed codes, plus rejected CSV lines."""
    invalid_dfs = [unusable_entries(inputs.table("tourney_entries"))]
    if with_requests:
        invalid_dfs.append(unusable_requests(inputs.requests))
    return reduce(DataFrame.unionByName, invalid_dfs, inputs.rejected_lines())


def _quarantine_invalid_input(
    inputs: Inputs, outputs: OutputTransaction, with_requests: bool
) -> None:
    observation = Observation()
    invalid_df = find_invalid_input(inputs, with_requests).observe(
        observation, *to_columns("count(*) AS rows")
    )
    path = write_report(invalid_df, outputs, QUARANTINE_FOLDER)
    log.info("set aside %d unusable input rows in %s", observation.get["rows"], path)


def _publish_predictions(
    model: WinModel, scored_df: DataFrame, output: Destination, single_file: bool
) -> ForecastResult:
    predictions = scored_df.select(
        "matchup_id", "season", "team1_id", "team2_id", "pred"
    )
    log.info("wrote %s", write_predictions(predictions, output, single_file))
    sort_cols = ["-season", "team1_id", "team2_id", "matchup_id"]
    preview = slice_rows(predictions, sort_cols, 1, PREVIEW_ROWS).select(
        "place", "matchup_id", "pred"
    )
    return ForecastResult(model, scored_df, predictions, preview)


def _build_backtest_result(
    model: WinModel, scored_df: DataFrame, season: int
) -> ForecastResult:
    report = scored_df.selectExpr(
        f"{season} AS season",
        f"{model.train_rows}L AS train_rows",
        "count(*) AS test_rows",
        f"{double_literal(model.c)} AS c",
        f"{strict_mean(log_loss())} AS log_loss",
    )
    sort_cols = ["day_num", "team1_id", "team2_id", "result"]
    preview = slice_rows(
        scored_df.select(*sort_cols, "pred"), sort_cols, 2, PREVIEW_ROWS
    ).selectExpr(
        "place", *sort_cols, "1 - pred AS loss_probability", "pred AS win_probability"
    )
    return ForecastResult(model, scored_df, report, preview)
