"""Baseline predictors whose log loss is the benchmark for the model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns, in_seasons, unpivot_by_name
from hoopcast.functions.scoring import log_loss
from hoopcast.operators.head_to_head import meetings, pair_key_exprs, pair_records
from hoopcast.operators.seeds import fill_default_seed, join_game_seeds
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.runtime import run_concurrently, materialize
from hoopcast.schemas import GAME_KEY, TOURNEY
from hoopcast.settings import Settings

BASELINES = ("even", "head_to_head", "seed_pair")


def compute_baseline_losses(
    games: DataFrame, seeds: Lookup, settings: Settings
) -> DataFrame:
    """Compute each baseline's log loss on every past tournament that has prior history.

    ``even`` always predicts 0.5. ``head_to_head`` uses prior games between the two teams, and
    ``seed_pair`` uses prior tournament games between their seeds; both apply Laplace smoothing (one
    extra win and loss). The loss is the same from either team's perspective, so only one is scored.
    """
    history_df = games.where(in_seasons(settings.history_seasons)).select(*GAME_KEY)
    seeded_df = join_game_seeds(history_df.where(f"phase = '{TOURNEY}'"), seeds)
    tourney_df = materialize(fill_default_seed(seeded_df, settings.default_seed))
    # Alias seeds as team IDs to reuse the head-to-head logic for seed-pair records.
    seed_games_df = tourney_df.selectExpr(
        "phase", "season", "day_num", "w_seed AS w_team_id", "l_seed AS l_team_id"
    )
    team_records, seed_records = run_concurrently(
        games.sparkSession,
        [
            partial(_get_prior_records, tourney_df, history_df, settings),
            partial(_get_prior_records, seed_games_df, seed_games_df, settings),
        ],
    )
    test_df = tourney_df.where(f"season > {settings.first_season}").selectExpr(
        "*",
        *pair_key_exprs("w_team_id", "l_team_id"),
        "least(w_seed, l_seed) AS low_seed",
        "greatest(w_seed, l_seed) AS high_seed",
    )
    return (
        join_lookups(
            test_df,
            team_records.on("season", "low_id", "high_id", prefix="teams_"),
            seed_records.on("season", "low_seed", "high_seed", prefix="seeds_"),
        )
        .selectExpr(
            "season",
            "0.5D AS even",
            f"{_winner_probability('teams', 'w_team_id = low_id')} AS head_to_head",
            f"{_winner_probability('seeds', 'w_seed = low_seed')} AS seed_pair",
        )
        .selectExpr("season", unpivot_by_name("baseline", BASELINES, chance="{0}"))
        .groupBy("season", "baseline")
        .agg(
            *to_columns(
                "2 * count(*) AS test_rows", f"avg({log_loss('chance')}) AS log_loss"
            )
        )
    )


def _get_prior_records(
    tested: DataFrame, history: DataFrame, settings: Settings
) -> Lookup:
    lookup_keys_df = tested.selectExpr(
        "season AS as_of", *pair_key_exprs("w_team_id", "l_team_id")
    )
    return pair_records(meetings(history), lookup_keys_df, settings)


def _winner_probability(prefix: str, low_won_expr: str) -> str:
    low_wins = f"{prefix}_low_wins"
    high_wins = f"{prefix}_high_wins"
    return f"coalesce((if({low_won_expr}, {low_wins}, {high_wins}) + 1) / ({low_wins} + {high_wins} + 2), 0.5D)"
