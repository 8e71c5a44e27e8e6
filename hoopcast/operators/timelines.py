"""Precomputed features for every season, so that serving a request is a point-in-time lookup.

A request may be for any season, but a team's features change only around the seasons in which it
played, was ranked or was seeded, and a pair's only after seasons in which the teams met. A timeline
holds the values effective from each such season, newest first, in one row per team or pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.features import (
    MatchupSet,
    SeasonAggregates,
    build_feature_rows,
    build_team_profiles,
)
from hoopcast.operators.head_to_head import PAIR_KEY, compute_pair_record_changes
from hoopcast.operators.skew import Lookup, join_lookups, estimate_hot_keys, salted_join
from hoopcast.runtime import rebind_to_session, clone_session
from hoopcast.settings import Settings

# Entries are already sorted by pair, so a sort aggregate can collect them without a hash map.
_SORT_AGG_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


@dataclass(frozen=True)
class FeatureTimelines:
    """A ``timeline`` of seeds and profiles per team, and one of head-to-head records per pair."""

    teams: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, totals: SeasonAggregates, settings: Settings) -> FeatureTimelines:
        """Compute the features for every season in which they can change."""
        change_points = totals.team_turns(settings).selectExpr(
            "as_of", "as_of AS season", "team_id AS first_id", "team_id AS second_id"
        )
        profiles = build_team_profiles(
            [MatchupSet("turns", change_points, (), range(0), False)], totals, settings
        )
        value_cols = [
            name
            for name in profiles.columns
            if name == "seed" or name.endswith("profile")
        ]
        pair_changes = compute_pair_record_changes(totals.wins, settings)
        pair_changes = rebind_to_session(
            pair_changes, clone_session(pair_changes.sparkSession, _SORT_AGG_SETTINGS)
        )
        timeline_expr = "sort_array(flatten(collect_list(entries)), false) AS timeline"
        return cls(
            _build_timelines(
                profiles.select("team_id", "as_of", *value_cols), ["team_id"]
            ),
            pair_changes.groupBy(*PAIR_KEY).agg(*to_columns(timeline_expr)),
        )

    def features(self, matchups: MatchupSet, settings: Settings) -> DataFrame:
        """Look up the features of the given matchups, leaving missing values null.

        The timelines are first filtered to the requested teams to reduce the data shuffled.
        """
        team_ids = matchups.rows.selectExpr(
            "explode(array(first_id, second_id)) AS team_id"
        )
        requested_teams = Lookup.of(team_ids.distinct(), "team_id")
        teams = join_lookups(self.teams, requested_teams, how="left_semi")
        pairs = join_lookups(
            self.pairs, *map(requested_teams.on, PAIR_KEY), how="left_semi"
        )

        hot_keys = estimate_hot_keys(
            matchups.rows, PAIR_KEY, ["first_id"], ["second_id"]
        )
        timelines = pairs.selectExpr(*PAIR_KEY, "timeline AS pair_timeline")
        joined_df = salted_join(matchups.rows, timelines, PAIR_KEY, hot=hot_keys)
        as_of_exprs = [f"{_entry_as_of_sql('pair_timeline', 'as_of')} AS record"]
        for side in ("first", "second"):
            timelines = teams.selectExpr(
                f"team_id AS {side}_id", f"timeline AS {side}_timeline"
            )
            joined_df = salted_join(joined_df, timelines, [f"{side}_id"], hot=hot_keys)
            for name in self.teams.schema["timeline"].dataType.elementType.names[1:]:
                entry_sql = _entry_as_of_sql(
                    f"{side}_timeline", "season" if name == "seed" else "as_of"
                )
                as_of_exprs.append(f"{entry_sql}.{name} AS {side}_{name}")
        record_cols = (
            f"record.{side}_{name}"
            for side in ("low", "high")
            for name in ("wins", "last")
        )
        enriched_df = joined_df.selectExpr(*matchups.rows.columns, *as_of_exprs).select(
            "*", *record_cols
        )
        return build_feature_rows(enriched_df, matchups, settings)


def _build_timelines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    entry_fields = ", ".join(df.drop(*keys).columns)
    timeline_expr = (
        f"sort_array(collect_list(struct({entry_fields})), false) AS timeline"
    )
    return df.groupBy(*keys).agg(*to_columns(timeline_expr))


def _entry_as_of_sql(timeline_col: str, season_col: str) -> str:
    """Return SQL for the latest timeline entry as of the season, or null if there is none."""
    return f"get(filter({timeline_col}, entry -> entry.as_of <= {season_col}), 0)"
