"""Select the single game per ordered pair that counts toward team form under the legacy rules.

These rules keep a pair's first game, sorting tournament games first, then wins, and only then by
date. The selected game can therefore change as seasons are added to the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopcast.functions.box_score import FOUL_DEPENDENT_METRICS
from hoopcast.functions.expressions import to_columns
from hoopcast.operators.history import (
    GAME_TIME_EXPR,
    RESULT_EXPR,
    mirror_games,
    team_column_exprs,
    with_metrics,
)
from hoopcast.schemas import TOURNEY

# Legacy sort order for the rows returned by ``compute_first_meeting_spans``.
LEGACY_ORDER = ("preference", "season", "day_num", "team1_id", "team2_id")


def compute_first_meeting_spans(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each game that ever ranks first for an ordered pair, with both teams' metrics.

    ``preference`` numbers the four priority classes from 0. Only the earliest game of a class can
    rank first. It is valid from the following season through ``last_as_of``, the season in which a
    higher-priority class first occurs; null means open-ended. One pass thus covers every season.

    Foul-dependent metrics are null from the loser's perspective, which lacks the loser's fouls.
    """
    value_cols = [
        "season",
        "day_num",
        *(f"{side}_{name}" for side in "wl" for name in metrics),
    ]
    # Tied games are duplicates, so each column can be selected independently in a hash aggregate.
    earliest_games = (
        with_metrics(games, metrics)
        .groupBy("phase", "w_team_id", "l_team_id")
        .agg(
            *to_columns(
                *(f"min_by({name}, {GAME_TIME_EXPR}) AS {name}" for name in value_cols)
            )
        )
    )
    mirrored_games = mirror_games(earliest_games).selectExpr(
        *team_column_exprs("team_id"),
        "phase",
        "season",
        "day_num",
        RESULT_EXPR,
        *(column for name in metrics for column in _legacy_metric_exprs(name)),
        f"2 * int(phase != '{TOURNEY}') + int(NOT won) AS preference",
    )
    higher_priority_window = (
        "PARTITION BY team1_id, team2_id ORDER BY preference "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    spans = mirrored_games.selectExpr(
        "*", f"min(season) OVER ({higher_priority_window}) AS last_as_of"
    )
    return spans.where("last_as_of IS NULL OR last_as_of > season")


def get_first_game_per_pair(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the game that ranks first for each ordered pair across all ``games``."""
    spans = compute_first_meeting_spans(games, metrics)
    return spans.where("last_as_of IS NULL").drop("preference", "last_as_of")


def _legacy_metric_exprs(metric: str) -> list[str]:
    if metric not in FOUL_DEPENDENT_METRICS:
        return team_column_exprs(metric)
    return [
        f"if(won, w_{metric}, NULL) AS team1_{metric}",
        f"if(won, l_{metric}, NULL) AS team2_{metric}",
    ]
