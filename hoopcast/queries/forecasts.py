"""Queries for win model forecasts, backtests and experiments."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.box_score import ALL_METRICS, CORE_METRICS, EXTENDED_METRICS
from hoopcast.functions.expressions import double_literal, in_seasons
from hoopcast.functions.identifiers import MATCHUP_ID
from hoopcast.operators.baselines import compute_baseline_losses
from hoopcast.operators.bracket import (
    select_optimal_picks,
    assign_bracket_slots,
    compute_advancement_probabilities,
)
from hoopcast.operators.features import feature_names
from hoopcast.operators.seeds import build_seed_lookup
from hoopcast.operators.validation import FOLD_SCORE_SCHEMA, assign_folds
from hoopcast.plans import refreshing
from hoopcast.plans.experiments import Backtests, run_backtests
from hoopcast.plans.forecast import (
    ForecastResult,
    run_forecast,
    run_scoring,
    find_invalid_input,
)
from hoopcast.plans.releases import ReleaseStore, compare_releases
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import run_concurrently, new_scratch_folder, create_local_df
from hoopcast.schemas import TOURNEY
from hoopcast.settings import AS_WRITTEN, DEFAULTS, HORIZONS, Settings
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.models import save_model
from hoopcast.sources.results import read_result

_LAST_PLAYED_SEASON = DEFAULTS.competition_season - 1
_BACKTEST_SETTINGS = replace(DEFAULTS, predict_season=_LAST_PLAYED_SEASON)
_SINGLE_FIT_SETTINGS = replace(DEFAULTS, c_grid=(1.0,))
_WALK_FORWARD_SEASONS = range(
    DEFAULTS.competition_season - 10, DEFAULTS.competition_season
)
_SIZE_AND_LOSS_COLUMNS = ("train_rows", "test_rows", "log_loss")


def forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train the model and write team 1's win probability per valid request."""
    return _run_scratch_forecast(spark, data_dir, DEFAULTS).result.select(
        "matchup_id", "pred"
    )


def forecast_submission_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job under the legacy rules, for consistency with earlier legacy forecasts."""
    return _run_scratch_forecast(spark, data_dir, AS_WRITTEN).result.select(
        "matchup_id", "pred"
    )


def refresh_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from all corrected and delivered data; return predictions, features and ``c``."""
    result = refreshing.refresh_forecast(
        Inputs(spark, data_dir), new_scratch_folder(spark, "refresh")
    )
    return result.scored.selectExpr(
        "* EXCEPT (pred)", f"{double_literal(result.model.c)} AS c", "pred"
    )


def forecast_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast and its refresh as two releases and compare them.

    The comparison shows how much new data and retraining changed each prediction.
    """
    folder = new_scratch_folder(spark, "releases")
    store = ReleaseStore(spark, folder)
    publish = partial(store.publish, Inputs(spark, data_dir))
    refresh = partial(
        refreshing.refreshed_inputs, Inputs(spark, data_dir), f"{folder}/stores"
    )
    first_release, refreshed_inputs = run_concurrently(spark, [publish, refresh])
    return compare_releases(first_release, store.publish(refreshed_inputs))


def backtest_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss on the last played tournament for a model trained on earlier seasons."""
    return _run_scratch_forecast(spark, data_dir, _BACKTEST_SETTINGS).result


def backtest_tournament_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last tournament under the legacy rules, to compare with the corrected loss."""
    return _run_scratch_forecast(
        spark, data_dir, replace(AS_WRITTEN, predict_season=_LAST_PLAYED_SEASON)
    ).result


def backtest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class probabilities for backtest rows 2 to 20, ordered by day and teams."""
    return _run_scratch_forecast(spark, data_dir, _BACKTEST_SETTINGS).preview


def set_aside_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries and requests that a forecast excludes because of malformed codes."""
    return find_invalid_input(Inputs(spark, data_dir))


def win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cross-validated win model, save it with its scaler and return its weights."""
    return _read_saved_weights(Inputs(spark, data_dir), DEFAULTS)


def win_model_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model weights under the legacy rules, to help interpret legacy forecasts."""
    return _read_saved_weights(Inputs(spark, data_dir), AS_WRITTEN)


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training game to one of five equal, unshuffled folds in season order."""
    games = Inputs(spark, data_dir).games.where(in_seasons(DEFAULTS.training_seasons))
    return assign_folds(games, DEFAULTS.folds)


def cv_accuracy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy and log loss for the grid search: ten ``c`` values, five folds."""
    grid_search = FeaturePlan(Inputs(spark, data_dir)).search()
    return create_local_df(spark, grid_search.scores, FOLD_SCORE_SCHEMA)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request using a saved model fitted once with ``c`` = 1."""
    return _score_from_saved_model(Inputs(spark, data_dir)).result


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 predictions, latest season first, for review before submission."""
    return _score_from_saved_model(Inputs(spark, data_dir)).preview


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's log odds into the contributions of its 18 features."""
    plan = FeaturePlan(Inputs(spark, data_dir), _SINGLE_FIT_SETTINGS)
    model, features = plan.fit_for(plan.requests)
    return model.contributions(features.dropDuplicates(["matchup_id"]), "matchup_id")


def bracket_advancement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's advancement probability per round of its league's next tournament."""
    return compute_advancement_probabilities(
        *_get_entrants_and_predictions(Inputs(spark, data_dir))
    )


def bracket_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each league's full bracket to maximize the expected number of correct picks."""
    entrants, predictions = _get_entrants_and_predictions(Inputs(spark, data_dir))
    return select_optimal_picks(
        entrants, compute_advancement_probabilities(entrants, predictions)
    )


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of three simple baselines on every past tournament."""
    inputs = Inputs(spark, data_dir)
    return compute_baseline_losses(
        inputs.games, build_seed_lookup(inputs.seeds), DEFAULTS
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each of the last ten tournaments with a model trained on earlier seasons."""
    summary = (
        _run_walk_forward_backtests(Inputs(spark, data_dir))
        .summary()
        .where("test_rows > 0")
    )
    return summary.selectExpr("int(trial) AS season", *_SIZE_AND_LOSS_COLUMNS, "brier")


def walk_forward_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each walk-forward backtest's accuracy, the metric used to tune ``c``."""
    summary = (
        _run_walk_forward_backtests(Inputs(spark, data_dir))
        .summary()
        .where("test_rows > 0")
    )
    return summary.selectExpr("int(trial) AS season", "test_rows", "accuracy")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed win rates in the walk-forward backtests."""
    return _run_walk_forward_backtests(Inputs(spark, data_dir)).calibration(bins=10)


def training_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last tournament per training window length, to assess older seasons' effect."""
    offsets = range(len(_BACKTEST_SETTINGS.history_seasons) - 1)
    trials = {
        str(offset): replace(_BACKTEST_SETTINGS, train_offset=offset)
        for offset in offsets
    }
    summary = run_backtests(Inputs(spark, data_dir), trials).summary()
    return summary.selectExpr("int(trial) AS train_offset", *_SIZE_AND_LOSS_COLUMNS)


def metric_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtests of the last tournament using 2, 8 and 14 box-score metrics."""
    metric_sets = (CORE_METRICS, EXTENDED_METRICS, ALL_METRICS)
    variants = (replace(_BACKTEST_SETTINGS, metrics=metrics) for metrics in metric_sets)
    trials = {
        f"{len(variant.metrics)} {len(feature_names(variant))}": variant
        for variant in variants
    }
    summary = run_backtests(Inputs(spark, data_dir), trials).summary()
    return summary.selectExpr(
        "int(split_part(trial, ' ', 1)) AS metric_count",
        "int(split_part(trial, ' ', 2)) AS feature_count",
        *_SIZE_AND_LOSS_COLUMNS,
    )


def horizon_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtests of the last tournament using one to four team form horizons."""
    horizon_sets = (tuple(HORIZONS)[: i + 1] for i in range(len(HORIZONS)))
    trials = {
        " ".join(horizons): replace(_BACKTEST_SETTINGS, horizons=horizons)
        for horizons in horizon_sets
    }
    summary = run_backtests(Inputs(spark, data_dir), trials).summary()
    return summary.selectExpr("trial AS horizons", *_SIZE_AND_LOSS_COLUMNS, "brier")


def history_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last tournament with base settings, default seed 17 and tournament-only data."""
    trials = {
        "base": _BACKTEST_SETTINGS,
        "default_seed_17": replace(_BACKTEST_SETTINGS, default_seed=17),
        "tourney_only": replace(_BACKTEST_SETTINGS, phases=(TOURNEY,)),
    }
    summary = run_backtests(Inputs(spark, data_dir), trials).summary()
    return summary.selectExpr("trial AS variant_name", *_SIZE_AND_LOSS_COLUMNS)


def _run_scratch_forecast(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ForecastResult:
    return run_forecast(
        Inputs(spark, data_dir), new_scratch_folder(spark, "forecast"), settings
    )


def _read_saved_weights(inputs: Inputs, settings: Settings) -> DataFrame:
    model = FeaturePlan(inputs, settings).fit()
    path = save_model(
        inputs.spark, model, settings, new_scratch_folder(inputs.spark, "model")
    )
    return read_result(inputs.spark, path).select("term", "weight", "c")


def _score_from_saved_model(inputs: Inputs) -> ForecastResult:
    folder = new_scratch_folder(inputs.spark, "scoring")
    plan = FeaturePlan(inputs, _SINGLE_FIT_SETTINGS)
    model, features = plan.fit_for(plan.requests)
    save_model(inputs.spark, model, plan.settings, folder)
    return run_scoring(plan, folder, folder, features)


def _get_entrants_and_predictions(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    season = DEFAULTS.predict_season
    predictions = (
        _score_from_saved_model(inputs)
        .result.where(
            f"season = {season} AND team1_id < team2_id AND matchup_id = {MATCHUP_ID}"
        )
        .select("team1_id", "team2_id", "pred")
        .dropDuplicates(["team1_id", "team2_id"])
    )
    entrants = assign_bracket_slots(
        inputs.table("tourney_entries"), inputs.table("teams"), season
    )
    return entrants, predictions


def _run_walk_forward_backtests(inputs: Inputs) -> Backtests:
    trials = {
        str(s): replace(DEFAULTS, predict_season=s) for s in _WALK_FORWARD_SEASONS
    }
    return run_backtests(inputs, trials)
