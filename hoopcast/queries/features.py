"""Queries for training and request features, and feature diagnostics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import diagnostics
from hoopcast.operators.features import (
    feature_names,
    summarize_missing_features,
    build_team_profiles,
)
from hoopcast.operators.scaling import Scaler
from hoopcast.plans.backfill import TrainingStore
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import run_concurrently, new_scratch_folder
from hoopcast.settings import AS_WRITTEN, DEFAULTS
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.models import save_scaler
from hoopcast.sources.results import read_result

_FEATURES = feature_names(DEFAULTS)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18 model features per valid request: seeds, head-to-head rates, form and rank."""
    plan = FeaturePlan(Inputs(spark, data_dir), DEFAULTS)
    return plan.features(plan.requests)


def matchup_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for each valid request under the legacy rules."""
    plan = FeaturePlan(Inputs(spark, data_dir), AS_WRITTEN)
    return plan.features(plan.requests)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels for the 11 training seasons, with one row per team per game."""
    plan = FeaturePlan(Inputs(spark, data_dir), DEFAULTS)
    return plan.features(plan.training())


def training_set_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set under the legacy rules."""
    plan = FeaturePlan(Inputs(spark, data_dir), AS_WRITTEN)
    return plan.features(plan.training())


def feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-value counts and imputed values per training season and team feature."""
    plan = FeaturePlan(Inputs(spark, data_dir), DEFAULTS)
    training = plan.training()
    profiles = build_team_profiles([training], plan.totals(training.seasons), DEFAULTS)
    return summarize_missing_features(profiles, training, DEFAULTS).drop("position")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training range, saved so that scoring can apply the same scaling."""
    scaler = Scaler.fit(training_set(spark, data_dir), _FEATURES)
    path = save_scaler(spark, scaler, new_scratch_folder(spark, "scaler"))
    return read_result(spark, path).drop("position")


def scaled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with every feature min-max scaled to [0, 1]."""
    plan = FeaturePlan(Inputs(spark, data_dir), DEFAULTS)
    training = plan.training()
    return plan.tables(training).scaled(training)


def scaled_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the request features using the training ranges, without clipping."""
    training_df, requests_df = _build_training_and_request_features(spark, data_dir)
    return Scaler.fit(training_df, _FEATURES).transform(requests_df)


def scaled_request_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the legacy request features using their own ranges, as legacy scoring does."""
    features_df = matchup_features_as_written(spark, data_dir)
    return Scaler.fit(features_df, _FEATURES).transform(features_df)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the requests."""
    return diagnostics.compute_feature_drift(
        *_build_training_and_request_features(spark, data_dir), _FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature and label correlations to identify redundant or uninformative features."""
    return diagnostics.correlations(
        training_set(spark, data_dir), ["result", *_FEATURES]
    )


def semantics_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare corrected and legacy feature values for the competition season's requests."""
    season_filter = f"season = {DEFAULTS.predict_season}"
    corrected_df, legacy_df = run_concurrently(
        spark,
        [
            lambda: matchup_features(spark, data_dir).where(season_filter),
            lambda: matchup_features_as_written(spark, data_dir).where(season_filter),
        ],
    )
    return diagnostics.compare_features(
        corrected_df, legacy_df, ["team1_id", "team2_id"], _FEATURES
    )


def season_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored training set, add one season incrementally and summarize the result."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_folder(spark, "backfill")
    for seasons in (DEFAULTS.training_seasons[:-1], DEFAULTS.training_seasons):
        TrainingStore(spark, folder).extend(inputs, seasons)
    return diagnostics.summarize_features(
        TrainingStore(spark, folder).read(), _FEATURES, ["season"]
    )


def _build_training_and_request_features(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    plan = FeaturePlan(Inputs(spark, data_dir), DEFAULTS)
    matchup_sets = plan.training(), plan.requests
    tables = plan.tables(*matchup_sets)
    return run_concurrently(
        spark, [partial(tables.features, matchups) for matchups in matchup_sets]
    )
