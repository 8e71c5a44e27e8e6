"""Save and load scoring artifacts (scalers, models and features) as Parquet tables."""

from __future__ import annotations

from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from hoopcast.operators.logistic import WinModel
from hoopcast.operators.scaling import FeatureRange, Scaler
from hoopcast.operators.timelines import FeatureTimelines
from hoopcast.runtime import run_concurrently, create_local_df
from hoopcast.settings import Settings
from hoopcast.sources.results import (
    Destination,
    committing,
    has_result,
    publish,
    read_result,
)
from hoopcast.sources.snapshots import Snapshot

INTERCEPT = "intercept"

_RANGE_SCHEMA = "position int, feature string, min_value double, max_value double"
_MODEL_SCHEMA = (
    "position int, term string, min_value double, max_value double, mean_value double, "
    "weight double, c double, train_rows bigint, feature_rules string"
)


def save_scaler(spark: SparkSession, scaler: Scaler, destination: Destination) -> str:
    """Write ``feature_ranges``, overwriting any existing ranges, and return its path."""
    rows = [
        (position, *feature_range)
        for position, feature_range in enumerate(scaler.ranges)
    ]
    ranges_df = create_local_df(spark, rows, _RANGE_SCHEMA)
    return publish(ranges_df.coalesce(1), destination, "feature_ranges")


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load the scaler written by ``save_scaler``."""
    rows = read_result(spark, f"{folder}/feature_ranges", _RANGE_SCHEMA).collect()
    return Scaler(tuple(FeatureRange(*row[1:]) for row in sorted(rows)))


def save_model(
    spark: SparkSession, model: WinModel, settings: Settings, destination: Destination
) -> str:
    """Write ``win_model``, overwriting any existing model, and return its path.

    Weights, feature order, scaling ranges, feature means, ``c`` and the feature rules are stored
    in a single file so that they cannot get out of sync.
    """
    terms = [(INTERCEPT, None, None, None, model.intercept)]
    for feature_range, mean, weight in zip(
        model.scaler.ranges, model.feature_means, model.weights
    ):
        terms.append((*feature_range, mean, weight))
    fit_metadata = (model.c, model.train_rows, settings.feature_rules)
    rows = [(position, *term, *fit_metadata) for position, term in enumerate(terms)]
    return publish(
        create_local_df(spark, rows, _MODEL_SCHEMA).coalesce(1),
        destination,
        "win_model",
    )


def load_model(spark: SparkSession, settings: Settings, folder: str) -> WinModel:
    """Load the model written by ``save_model``, validating its feature rules against ``settings``."""
    model_df = read_result(spark, f"{folder}/win_model", _MODEL_SCHEMA)
    intercept, *terms = sorted(model_df.collect())
    settings.require_feature_rules(intercept.feature_rules)
    return WinModel(
        scaler=Scaler(
            tuple(FeatureRange(t.term, t.min_value, t.max_value) for t in terms)
        ),
        weights=tuple(term.weight for term in terms),
        intercept=intercept.weight,
        c=intercept.c,
        feature_means=tuple(term.mean_value for term in terms),
        train_rows=intercept.train_rows,
    )


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a committed model."""
    return has_result(spark, f"{folder}/win_model")


def save_features(
    spark: SparkSession, features: FeatureTimelines, destination: Destination
) -> None:
    """Write the feature tables under ``features``, overwriting any existing ones."""
    tables = vars(features).items()
    with committing(spark, destination) as txn:
        run_concurrently(
            spark, (partial(txn.write, df, f"features/{name}") for name, df in tables)
        )


def load_features(spark: SparkSession, folder: str) -> FeatureTimelines:
    """Load a consistent snapshot of the tables written by a single ``save_features`` call."""
    read_table = partial(Snapshot(spark).read, folder)
    return FeatureTimelines(
        *(read_table(f"features/{field.name}") for field in fields(FeatureTimelines))
    )
