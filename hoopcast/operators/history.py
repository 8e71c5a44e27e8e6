"""Reshape winner/loser game records into labelled rows from each team's perspective."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hoopcast.functions.box_score import metric_sql
from hoopcast.operators.seeds import fill_default_seed, join_box_score_seeds
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.schemas import COUNT_COLUMNS, REGULAR, TOURNEY
from hoopcast.settings import Settings

RESULT_EXPR = "double(won) AS result"

# Season and day packed into one sort key. Unlike a struct, it allows hash aggregation.
GAME_TIME_EXPR = "shiftleft(bigint(season), 32) + (day_num + 2147483648L)"

# Columns that identify one team's side of a mirrored game.
SIDE_COLUMNS = (
    "phase",
    "season",
    "day_num",
    "if(won, w_team_id, l_team_id) AS team_id",
    "if(won, l_team_id, w_team_id) AS opponent_id",
    RESULT_EXPR,
)


def with_phase(games: DataFrame, phase: str) -> DataFrame:
    """Prepend a constant ``phase`` column to the games."""
    return games.selectExpr(f"'{phase}' AS phase", "*")


def union_phases(tourney: DataFrame, regular: DataFrame) -> DataFrame:
    """Union tournament and regular-season games, tagging each with its ``phase``."""
    return with_phase(tourney, TOURNEY).unionByName(with_phase(regular, REGULAR))


def mirror_games(games: DataFrame) -> DataFrame:
    """Duplicate each row, with ``won`` true for the winner's side and false for the loser's.

    Both sides come from a single scan, and column pruning still applies.
    """
    return games.selectExpr("*", "explode(array(true, false)) AS won")


def team_value_sql(column: str) -> str:
    """Return SQL for the team's own value of a mirrored ``w_``/``l_`` column pair."""
    return f"if(won, w_{column}, l_{column})"


def opponent_value_sql(column: str) -> str:
    """Return SQL for the opponent's value of a mirrored ``w_``/``l_`` column pair."""
    return f"if(won, l_{column}, w_{column})"


def team_column_exprs(*columns: str) -> list[str]:
    """Return SQL for the ``team1_`` and then the ``team2_`` columns of a mirrored game."""
    return [
        f"{team_value_sql(name)} AS team1_{name.removeprefix('team_')}"
        for name in columns
    ] + [
        f"{opponent_value_sql(name)} AS team2_{name.removeprefix('team_')}"
        for name in columns
    ]


def with_metrics(games: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Add ``w_<metric>`` and ``l_<metric>`` for each metric that is not already present."""
    missing_metrics = [name for name in metrics if f"w_{name}" not in games.columns]
    return games.selectExpr(
        "*",
        *(
            f"{metric_sql(name, side, other)} AS {side}_{name}"
            for name in missing_metrics
            for side, other in ("wl", "lw")
        ),
    )


def explode_team_games(games: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Explode each game into one row per team, with its opponent, ``result`` and own metrics."""
    mirrored_games = mirror_games(with_metrics(games, metrics))
    return mirrored_games.selectExpr(
        *SIDE_COLUMNS, *(f"{team_value_sql(name)} AS {name}" for name in metrics)
    )


def filter_eligible_games(
    games: DataFrame, seeds: DataFrame, settings: Settings
) -> DataFrame:
    """Filter games to the configured phases and, in ``as_written`` mode, to seeded losers."""
    games = games.where(games.phase.isin(*settings.phases))
    if not settings.as_written:
        return games
    seeded_losers = seeds.selectExpr("season", "team_id AS l_team_id")
    return join_lookups(
        games, Lookup.of(seeded_losers, "season", "l_team_id"), how="left_semi"
    )


def build_labelled_history(
    games: DataFrame, seeds: Lookup, settings: Settings
) -> DataFrame:
    """Build two labelled rows per game, with ``team1_``/``team2_`` seeds, scores, venue and counts.

    The venue is recorded for the winner only. In ``as_written`` mode, games lost by an unseeded
    team are dropped and ``team1_pf`` (fouls) is null in the loser's row.
    """
    seeded_games = join_box_score_seeds(
        games.where(games.phase.isin(*settings.phases)), seeds
    )
    count_exprs = team_column_exprs(*COUNT_COLUMNS)
    if settings.as_written:
        seeded_games = seeded_games.where("l_seed IS NOT NULL")
        count_exprs[COUNT_COLUMNS.index("pf")] = "if(won, w_pf, NULL) AS team1_pf"
    return mirror_games(
        fill_default_seed(seeded_games, settings.default_seed)
    ).selectExpr(
        "phase",
        "season",
        "day_num",
        *team_column_exprs("team_id"),
        RESULT_EXPR,
        *team_column_exprs("seed"),
        *team_column_exprs("score"),
        "if(won, w_loc, NULL) AS team1_loc",
        "if(won, NULL, w_loc) AS team2_loc",
        "num_ot",
        *count_exprs,
    )


def extract_games_from_history(history: DataFrame) -> DataFrame:
    """Reconstruct the source games from the winners' rows of ``build_labelled_history``."""
    prefix_pairs = (("w", "team1"), ("l", "team2"))
    return history.where("result = 1").selectExpr(
        *("phase", "season", "day_num", "num_ot", "team1_loc AS w_loc"),
        *(f"{team}_id AS {side}_team_id" for side, team in prefix_pairs),
        *(
            f"{team}_{name} AS {side}_{name}"
            for side, team in prefix_pairs
            for name in ("score", *COUNT_COLUMNS)
        ),
    )
