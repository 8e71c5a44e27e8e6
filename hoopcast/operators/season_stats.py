"""Box-score metrics aggregated by team, season and league."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import (
    to_columns,
    unpivot_by_name,
    sum_and_count_exprs,
)
from hoopcast.operators.head_to_head import PAIR_KEY, meetings, pair_key_exprs
from hoopcast.operators.history import (
    SIDE_COLUMNS,
    mirror_games,
    team_value_sql,
    explode_team_games,
    with_metrics,
)
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.runtime import run_concurrently, materialize, create_local_df


def compute_team_season_means(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute games, wins and metric means per team and season (means of ratios, not ratios of sums)."""
    return (
        explode_team_games(games, metrics)
        .groupBy("season", "team_id")
        .agg(
            *to_columns(
                "count(*) AS games",
                "count_if(result = 1) AS wins",
                *_mean_exprs(metrics),
            )
        )
    )


def get_league_leaders(
    games: DataFrame, teams: DataFrame, metric: str, places: int
) -> DataFrame:
    """Return the top ``places`` teams per league and season by their mean of ``metric``.

    Spark applies the limit within each partition before the window shuffle, so this scales to any
    league size. Means are rounded for sorting so that summation order cannot affect the ranking.
    """
    place_sql = f"""row_number() OVER (
        PARTITION BY season, league_id ORDER BY round({metric}, 6) DESC, team_id) AS place"""
    return (
        explode_team_games(games, [metric])
        .groupBy("season", "team_id")
        .agg(*to_columns(f"count({metric}) AS games", *_mean_exprs([metric])))
        .where("games > 0")
        .join(teams.where("league_id IS NOT NULL"), "team_id")
        .selectExpr(
            "season", "league_id", place_sql, "team_id", "team_name", "games", metric
        )
        .where(f"place <= {places}")
    )


def compute_phase_means(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute metric means per season and phase, plus a rollup of both phases labelled ``all``."""
    mean_exprs = (
        f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}" for name in metrics
    )
    return (
        explode_team_games(games, metrics)
        .groupBy("season", *to_columns("phase AS played_in"))
        .agg(
            *to_columns("count_if(result = 1) AS games", *sum_and_count_exprs(metrics))
        )
        .selectExpr("*", "explode(array(played_in, 'all')) AS phase")
        .groupBy("season", "phase")
        .agg(*to_columns("sum(games) AS games", *mean_exprs))
    )


def compare_winners_and_losers(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute winner and loser means and standard deviations per metric, where both are non-null."""
    metric_values = (
        with_metrics(games, metrics)
        .selectExpr(
            unpivot_by_name(
                "metric", metrics, winner="double(w_{0})", loser="double(l_{0})"
            )
        )
        .where("winner IS NOT NULL AND loser IS NOT NULL")
    )
    all_metrics = create_local_df(games.sparkSession, zip(metrics), "metric string")
    return (
        metric_values.unionByName(all_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            *to_columns(
                "count(winner) AS games",
                "avg(winner) AS winner_mean",
                "avg(loser) AS loser_mean",
                "stddev_samp(winner) AS winner_sd",
                "stddev_samp(loser) AS loser_sd",
            )
        )
    )


def join_all_time_means(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per game and team with its all-time head-to-head win rate and metric means.

    Means are aggregated and joined back because a window would put all of a team's rows in one task.
    """
    low_rate = "sum(low_wins) / sum(low_wins + high_wins) AS low_rate"
    high_rate = "sum(high_wins) / sum(low_wins + high_wins) AS high_rate"
    pair_means = (
        meetings(games).groupBy(*PAIR_KEY).agg(*to_columns(low_rate, high_rate))
    )
    by_team = explode_team_games(games, metrics).groupBy("team_id")
    team_means = by_team.agg(*to_columns(*_mean_exprs(metrics, "_mean")))
    pair_lookup, team_lookup = run_concurrently(
        games.sparkSession,
        [
            lambda: Lookup.of(pair_means, *PAIR_KEY),
            lambda: Lookup.of(team_means, "team_id"),
        ],
    )
    game_metrics = with_metrics(games, metrics).selectExpr(
        "*", *pair_key_exprs("w_team_id", "l_team_id")
    )
    side_lookups = (
        team_lookup.on(f"{side}_team_id", prefix=f"{side}_") for side in "wl"
    )
    return mirror_games(
        join_lookups(game_metrics, pair_lookup, *side_lookups)
    ).selectExpr(
        *SIDE_COLUMNS,
        *(f"{team_value_sql(name)} AS {name}" for name in metrics),
        f"if({team_value_sql('team_id')} = low_id, low_rate, high_rate) AS result_mean",
        *(f"{team_value_sql(f'{name}_mean')} AS {name}_mean" for name in metrics),
    )


def compute_opponent_strength(games: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute opponents' mean consensus rank and win rate against others, per season and team."""
    pairings = materialize(
        explode_team_games(games)
        .groupBy("season", "team_id", "opponent_id")
        .agg(*to_columns("count(*) AS games", "sum(result) AS wins"))
    )
    team_records = (
        pairings.groupBy("season", "team_id")
        .agg(*to_columns("sum(games) AS games", "sum(wins) AS wins"))
        .join(ranks, ["season", "team_id"], "left")
    )
    opponent_lookup = Lookup.of(team_records, "season", "team_id").on(
        "season", "opponent_id", prefix="their_"
    )

    def weighted_mean_sql(column: str) -> str:
        return f"try_divide(sum(games * {column}), sum(if({column} IS NULL, 0, games)))"

    return (
        join_lookups(pairings, opponent_lookup)
        .selectExpr(
            "*",
            "try_divide(their_wins - (games - wins), their_games - games) their_rate",
        )
        .groupBy("season", "team_id")
        .agg(
            *to_columns(
                "sum(games) AS games",
                "sum(wins) / sum(games) AS win_rate",
                f"{weighted_mean_sql('their_rate')} AS opponent_win_rate",
                f"{weighted_mean_sql('their_ordinal_rank')} AS opponent_rank",
            )
        )
    )


def _mean_exprs(metrics: Sequence[str], suffix: str = "") -> list[str]:
    return [f"avg({name}) AS {name}{suffix}" for name in metrics]
