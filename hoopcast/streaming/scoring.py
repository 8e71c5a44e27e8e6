"""Streaming inference for matchup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.identifiers import IS_VALID_MATCHUP
from hoopcast.operators.features import MatchupSet, team_feature_names
from hoopcast.operators.timelines import FeatureTimelines
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import run_concurrently
from hoopcast.settings import DEFAULTS, Settings
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.models import (
    has_model,
    load_features,
    load_model,
    save_features,
    save_model,
)
from hoopcast.sources.results import committing
from hoopcast.sources.stores import AppendTable
from hoopcast.streaming.job import StreamJob


def prepare_scoring(inputs: Inputs, folder: str, settings: Settings = DEFAULTS) -> None:
    """Save the precomputed features and trained model that ``ScoringStream`` needs to ``folder``.

    Both are committed together. Does nothing if the folder already has a model, so that a stream
    resumes with the model it started with.
    """
    spark = inputs.spark
    if has_model(spark, folder):
        return
    plan = FeaturePlan(inputs, settings)
    totals = plan.stored_totals()
    with committing(spark, folder) as outputs:

        def write_features() -> None:
            save_features(spark, FeatureTimelines.of(totals, settings), outputs)

        model, _ = run_concurrently(spark, [lambda: plan.fit(totals), write_features])
        save_model(spark, model, settings, outputs)


class ScoringStream(StreamJob):
    """Appends predictions for valid requests to one table and quarantines invalid IDs in another.

    Missing features are imputed with their training means and scaling uses the training ranges, so
    a prediction is never null and never depends on the other requests in its batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        """Load the model and features saved by ``prepare_scoring``. The settings must match."""
        super().__init__(spark, folder)
        self.settings = settings
        self._model = load_model(spark, settings, folder)
        self._features = load_features(spark, folder)
        self._answers = AppendTable(
            spark, f"{folder}/answers", "matchup_id string, pred double"
        )
        self._invalid = AppendTable(
            spark, f"{folder}/invalid_requests", "matchup_id string"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self._answers.append(self._predict(batch_df), batch_name),
                lambda: self._invalid.append(
                    batch_df.where(f"NOT {IS_VALID_MATCHUP}"), batch_name
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self._answers.read()

    def invalid_requests(self) -> DataFrame:
        """Return the requests rejected for an invalid matchup ID."""
        return self._invalid.read()

    def _predict(self, requests_df: DataFrame) -> DataFrame:
        matchups = MatchupSet.from_requests(requests_df, self.settings)
        feature_means = dict(
            zip(self._model.scaler.features, self._model.feature_means)
        )
        fill_values = {
            name: feature_means[name] for name in team_feature_names(self.settings)
        }
        features_df = self._features.features(matchups, self.settings).fillna(
            fill_values
        )
        return self._model.predict(features_df).select("matchup_id", "pred")
