"""Queries for team form as of the start of a season or game."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.box_score import ALL_METRICS, CORE_METRICS
from hoopcast.functions.expressions import unpivot_by_name
from hoopcast.operators import form
from hoopcast.operators.history import filter_eligible_games
from hoopcast.settings import AS_WRITTEN, DEFAULTS, HORIZONS
from hoopcast.sources.inputs import Inputs


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean points and impact share before each season.

    The horizons are all prior seasons, the previous season and the previous two seasons.
    """
    return form.compute_form_by_season(Inputs(spark, data_dir).games, DEFAULTS)


def team_form_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team form under the legacy rules: per role, using one game per opponent."""
    inputs = Inputs(spark, data_dir)
    return form.compute_form_by_season(
        filter_eligible_games(inputs.games, inputs.seeds, AS_WRITTEN), AS_WRITTEN
    )


def team_form_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team form for all 14 metrics in long format, adding a three-season horizon."""
    settings = replace(DEFAULTS, metrics=ALL_METRICS, horizons=tuple(HORIZONS))
    wide_df = form.compute_form_by_season(Inputs(spark, data_dir).games, settings)
    value_templates = {f"value_{horizon}": f"{{0}}_{horizon}" for horizon in HORIZONS}
    return wide_df.selectExpr(
        "season", "team_id", unpivot_by_name("metric", ALL_METRICS, **value_templates)
    )


def team_form_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median points and impact share before each season, for robustness to outliers."""
    return form.compute_median_form_by_season(Inputs(spark, data_dir).games, DEFAULTS)


def rolling_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record and form over a rolling 30-day window before each game."""
    return form.compute_rolling_form(
        Inputs(spark, data_dir).games, CORE_METRICS, days=30
    )
