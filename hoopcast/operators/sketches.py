"""Approximate input profiling with fixed-size, mergeable sketches.

Distinct counts use theta sketches. These keep the smallest hashes seen, so they are exact for small
sets and unaffected by duplicates or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import (
    double_literal,
    to_columns,
    in_seasons,
    unpivot_by_name,
    explode_seasons_after,
)
from hoopcast.operators.head_to_head import pair_key_exprs
from hoopcast.operators.history import explode_team_games
from hoopcast.runtime import create_local_df
from hoopcast.settings import Settings

PERCENTILES = (1, 25, 50, 75, 99)

# Size (k) of the KLL quantile sketch, giving a normalized rank error below 0.04%.
QUANTILE_SKETCH_SIZE = 8_000

# A theta sketch keeps 2 ** SKETCH_BITS hashes, for a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_metric_percentiles(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the count and approximate percentiles of per-game values by season and metric."""
    quantiles_sql = ", ".join(double_literal(percent / 100) for percent in PERCENTILES)
    count_exprs = (f"count({name}) AS {name}_count" for name in metrics)
    sketch_exprs = (
        f"kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE}) AS {name}_sketch"
        for name in metrics
    )
    unpivot_expr = unpivot_by_name(
        "metric", metrics, value_count="{0}_count", sketch="{0}_sketch"
    )
    return (
        explode_team_games(games, metrics)
        .groupBy("season")
        .agg(*to_columns(*count_exprs, *sketch_exprs))
        .selectExpr("season", unpivot_expr)
        .where("value_count > 0")
        .selectExpr(
            "*",
            f"kll_sketch_get_quantile_double(sketch, array({quantiles_sql})) AS found",
        )
        .selectExpr(
            "season",
            "metric",
            "value_count",
            *(
                f"found[{index}] AS p{percent:02d}"
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_history_coverage(games: DataFrame, settings: Settings) -> DataFrame:
    """Count the games and approximate distinct teams and pairs before each feature season.

    Each season is sketched once; a target season merges the sketches of earlier seasons.
    """
    seasons = settings.feature_seasons
    sketch_inputs = {
        "low": "low_id",
        "high": "high_id",
        "pairs": "xxhash64(low_id, high_id)",
    }
    sketch_exprs = (
        f"theta_sketch_agg({expr}, {SKETCH_BITS}) AS {name}"
        for name, expr in sketch_inputs.items()
    )
    season_sketches = (
        games.where(in_seasons(settings.history_seasons))
        .selectExpr("season AS played_in", *pair_key_exprs("w_team_id", "l_team_id"))
        .groupBy("played_in")
        .agg(*to_columns("count(*) AS game_rows", *sketch_exprs))
        .selectExpr("*", f"{explode_seasons_after('played_in', seasons)} AS season")
    )
    all_seasons = create_local_df(games.sparkSession, zip(seasons), "season int")
    low, high, pairs = (
        f"theta_union_agg({name}, {SKETCH_BITS})" for name in sketch_inputs
    )
    return (
        season_sketches.unionByName(all_seasons, allowMissingColumns=True)
        .groupBy("season")
        .agg(
            *to_columns(
                "coalesce(sum(game_rows), 0) AS game_rows",
                f"theta_sketch_estimate(theta_union({low}, {high}, {SKETCH_BITS})) AS approx_teams",
                f"theta_sketch_estimate({pairs}) AS approx_pairs",
            )
        )
    )


def estimate_system_coverage(rankings: DataFrame) -> DataFrame:
    """Compute the rank count, maximum rank and approximate distinct teams per system and season."""
    return (
        rankings.where("system_name IS NOT NULL AND ordinal_rank IS NOT NULL")
        .groupBy("system_name", "season")
        .agg(
            *to_columns(
                "count(*) AS rank_rows",
                "max(ordinal_rank) AS max_rank",
                f"theta_sketch_estimate(theta_sketch_agg(team_id, {SKETCH_BITS})) AS approx_teams",
            )
        )
    )
