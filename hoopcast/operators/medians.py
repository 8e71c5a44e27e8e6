"""Exact medians of each team's game metrics before each season.

Medians cannot be merged from partial aggregates. Instead, one distributed sort of all values
spreads a skewed team over many tasks, and the middle values are located from per-slice counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns, explode_seasons_after
from hoopcast.operators.ordering import compute_expanding_medians


def compute_team_medians(
    team_games: DataFrame, metrics: Sequence[str], seasons: range
) -> DataFrame:
    """Compute ``<metric>_median`` at the start of each season, for teams with an earlier game.

    ``team_games`` must have one row per team and game, all from before the last of ``seasons``.
    """
    cast_exprs = ", ".join(f"double({name})" for name in metrics)
    metric_values = team_games.selectExpr(
        "*", f"posexplode(array({cast_exprs})) AS (metric, value)"
    )
    team_seasons = (
        team_games.groupBy("team_id")
        .agg(*to_columns("min(season) AS debut"))
        .selectExpr("team_id", f"{explode_seasons_after('debut', seasons)} AS as_of")
    )
    pivot_exprs = (
        f"max(median) FILTER (WHERE metric = {index}) AS {name}_median"
        for index, name in enumerate(metrics)
    )
    return (
        compute_expanding_medians(metric_values, ["team_id", "metric"], seasons)
        .unionByName(team_seasons, allowMissingColumns=True)
        .groupBy(*to_columns("as_of AS season"), "team_id")
        .agg(*to_columns(*pivot_exprs))
    )
