"""Elo ratings, updated day by day with all seasons processed in parallel.

A season that fits in a single task is computed in memory (see ``schedules``).

Games of larger seasons are written partitioned by day, so each day reads only its own partition.
Each job processes a few days as one chain of aggregations without joins. Only the teams that play
on those days are shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import double_literal, to_columns
from hoopcast.operators.head_to_head import PAIR_KEY, meetings
from hoopcast.operators.schedules import (
    Schedule,
    compute_season_ratings,
    check_season_sizes,
    split_seasons_by_size,
)
from hoopcast.operators.skew import counted_hot_keys, with_salt_count
from hoopcast.runtime import (
    rebind_to_session,
    build_loop_session,
    materialize,
    measured,
    new_scratch_folder,
    shuffle_partitions,
)

# The rating at the start of a season, the maximum change per game, and the rating difference that
# makes a win ten times as likely as a loss.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
ELO_SCALE = 400.0

DAYS_PER_JOB = 3

_TEAM_KEY = ["season", "team_id"]


def elo(games: DataFrame) -> DataFrame:
    """Compute each team's end-of-season Elo rating. Each day's games use start-of-day ratings."""
    small_seasons, large_seasons = split_seasons_by_size(
        games, materialize(check_season_sizes(games, "day_num"))
    )
    ratings = materialize(
        compute_season_ratings(
            small_seasons, "day_num", _compute_elo_local, "rating double"
        )
    )
    return (
        ratings
        if large_seasons is None
        else ratings.unionByName(_compute_elo_distributed(large_seasons))
    )


def _compute_elo_local(season: Schedule) -> dict[str, np.ndarray]:
    """Compute each team's final ``rating`` in memory. ``season.values`` holds the game days."""
    rating = np.full(len(season.teams), INITIAL_RATING)
    _, games_per_day = np.unique(season.values, return_counts=True)
    for game_indices in np.split(
        np.argsort(season.values), np.cumsum(games_per_day)[:-1]
    ):
        delta = K_FACTOR * (
            1 - 1 / (1 + 10 ** (-season.leads(rating, game_indices) / ELO_SCALE))
        )
        np.add.at(rating, season.winners[game_indices], delta)
        np.add.at(rating, season.losers[game_indices], -delta)
    return {"rating": rating}


def _compute_elo_distributed(games: DataFrame) -> DataFrame:
    """Compute the same ratings as ``_compute_elo_local`` for seasons of any size."""
    spark = games.sparkSession
    played = materialize(
        meetings(games)
        .groupBy("season", "day_num", *PAIR_KEY)
        .agg(*to_columns("count(*) AS meetings", "sum(low_wins) AS low_wins"))
    )
    teams, team_stats = measured(
        played.selectExpr("*", "explode(array(low_id, high_id)) AS team_id")
        .groupBy(*_TEAM_KEY)
        .agg(
            *to_columns(
                "sum(meetings) AS games",
                "collect_set(day_num) AS days",
                "count(*) count",
            )
        ),
        rows="count(*)",
    )
    hot_teams = counted_hot_keys(teams, _TEAM_KEY)
    for side in ("low", "high"):
        played = with_salt_count(
            played, ["season", f"{side}_id"], hot_teams, f"{side}_salts"
        )

    fixtures_path = new_scratch_folder(spark, "fixtures")
    fixtures = _build_salted_fixtures(played.where("low_id != high_id"))
    fixtures.hint("rebalance", "day_num").write.partitionBy("day_num").parquet(
        fixtures_path
    )
    counts_by_day = dict(fixtures.groupBy("day_num").count().collect())

    loop_session = build_loop_session(
        spark, team_stats["rows"] + max(counts_by_day.values(), default=0)
    )
    fixtures_by_day = loop_session.read.schema(fixtures.schema).parquet(fixtures_path)
    ratings = with_salt_count(
        rebind_to_session(teams, loop_session), _TEAM_KEY, hot_teams
    ).selectExpr(
        *_TEAM_KEY,
        "games",
        "days",
        "n_salts",
        f"{double_literal(INITIAL_RATING)} AS rating",
    )
    for start in range(0, len(counts_by_day), DAYS_PER_JOB):
        batch_days = sorted(counts_by_day)[start : start + DAYS_PER_JOB]
        plays_in_batch = (
            f"arrays_overlap(days, array({', '.join(map(str, batch_days))}))"
        )
        updates = ratings.where(plays_in_batch)
        for day in batch_days:
            updates = _compute_daily_updates(
                updates, fixtures_by_day.where(f"day_num = {day}")
            )
        merged = ratings.where(f"NOT {plays_in_batch}").union(_standings(updates))
        ratings = materialize(merged.coalesce(shuffle_partitions(loop_session)))
    return rebind_to_session(ratings.select(*_TEAM_KEY, "games", "rating"), spark)


def _build_salted_fixtures(played: DataFrame) -> DataFrame:
    """Key each pair's daily games by the less skewed team, and assign a salt for the opponent."""
    return played.selectExpr("*", "low_salts <= high_salts AS low_first").selectExpr(
        "day_num",
        "season",
        "if(low_first, low_id, high_id) AS team_id",
        """struct(
            if(low_first, high_id, low_id) AS opponent_id,
            int(pmod(xxhash64(low_id, high_id), greatest(low_salts, high_salts))) AS salt,
            meetings,
            if(low_first, low_wins, meetings - low_wins) AS wins
        ) AS fixture""",
    )


def _standings(rows: DataFrame, *more: str) -> DataFrame:
    """Sum partial ratings into one row per team. ``more`` holds additional aggregate expressions."""
    passthrough_exprs = (
        f"max({name}) AS {name}" for name in ("games", "days", "n_salts")
    )
    return rows.groupBy(*_TEAM_KEY).agg(
        *to_columns(*passthrough_exprs, "sum(rating) AS rating", *more)
    )


def _compute_daily_updates(ratings: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the start-of-day ratings and the day's deltas, as rows for ``_standings`` to sum.

    Each fixture is shuffled with its team's rating to a window partition keyed by opponent and
    salt. The opponent's rating is replicated to every salt as a placeholder fixture with no games.
    Only the copy at salt 0 contributes its rating to the output.
    """
    placeholder_fixtures = (
        "transform(sequence(0, n_salts - 1), salt -> "
        "struct(team_id AS opponent_id, salt AS salt, 0L AS meetings, 0L AS wins))"
    )
    opponent_rating = "max(if(meetings = 0, rating, NULL)) OVER (PARTITION BY season, opponent_id, salt)"
    expected_wins = f"meetings / (1 + pow(10, ({opponent_rating} - rating) / {double_literal(ELO_SCALE)}))"
    return (
        _standings(
            ratings.unionByName(fixtures, allowMissingColumns=True),
            "collect_list(fixture) AS today",
        )
        .selectExpr(*ratings.columns, f"inline(concat(today, {placeholder_fixtures}))")
        .selectExpr(
            "*", f"{double_literal(K_FACTOR)} * (wins - {expected_wins}) AS change"
        )
        .selectExpr(
            "season",
            """stack(2,
                team_id, games, days, n_salts, if(meetings = 0 AND salt = 0, rating, change),
                opponent_id, NULL, NULL, NULL, -change
            ) AS (team_id, games, days, n_salts, rating)""",
        )
    )
