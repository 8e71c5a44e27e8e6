"""Incremental backfill of the stored training set, one season at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators.features import team_feature_names
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import run_concurrently, create_local_df
from hoopcast.settings import DEFAULTS, Settings
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.stores import AppendTable

_MATCHUP_SCHEMA = (
    "phase string, season int, day_num int, team1_id bigint, team2_id bigint, result double, "
    "team1_seed int, team2_seed int, result_last double, result_mean double"
)


class TrainingStore:
    """Features and labels stored under ``<folder>/training_set``, with one partition per season.

    A season's rows do not depend on later seasons, so they never need rebuilding. A commit marker
    written last marks a season as complete; a partially written season has none and is rebuilt.
    The store rejects appends whose feature rules differ from those it was created with.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        team_schema = ", ".join(
            f"{name} double" for name in team_feature_names(settings)
        )
        self._table = AppendTable(
            spark, f"{folder}/training_set", f"{_MATCHUP_SCHEMA}, {team_schema}"
        )
        self._rules = AppendTable(
            spark, f"{folder}/training_set_rules", "feature_rules string"
        )

    def complete_seasons(self) -> list[int]:
        """Return the committed seasons in ascending order."""
        return sorted(int(part) for part in self._table.parts())

    def extend(self, inputs: Inputs, seasons: range) -> list[int]:
        """Backfill any of the given seasons that are not yet complete, and return those seasons.

        History is read once for all of them, but each is committed as soon as it is written.
        """
        self._claim()
        missing_seasons = sorted(set(seasons) - set(self.complete_seasons()))
        if not missing_seasons:
            return missing_seasons
        plan = FeaturePlan(inputs, self.settings)
        all_matchups = plan.training(range(missing_seasons[0], missing_seasons[-1] + 1))
        tables = plan.tables(all_matchups)
        fill_values = tables.fills(all_matchups)

        def write_season(season: int) -> None:
            season_df = tables.join(
                plan.training(range(season, season + 1)), fill_values
            )
            self._table.append(season_df, str(season))

        run_concurrently(
            inputs.spark, [partial(write_season, season) for season in missing_seasons]
        )
        return missing_seasons

    def read(self) -> DataFrame:
        """Read the rows of all complete seasons."""
        return self._table.read()

    def _claim(self) -> None:
        if self._rules.parts():
            self.settings.require_feature_rules(
                self._rules.read().first().feature_rules
            )
        else:
            rules = [(self.settings.feature_rules,)]
            self._rules.append(
                create_local_df(self._rules.spark, rules, self._rules.schema), "first"
            )
