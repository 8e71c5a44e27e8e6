"""Tournament bracket operators: pairings, seed win rates, advancement probabilities and picks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.functions.identifiers import MATCHUP_ID, SEED
from hoopcast.operators.history import mirror_games, team_column_exprs
from hoopcast.operators.seeds import join_game_seeds
from hoopcast.operators.skew import Lookup, join_lookups, estimate_hot_keys, salted_join
from hoopcast.runtime import materialize, shuffle_partitions

# Bracket layout from top to bottom: the regions, and the seed order within each region.
REGIONS = "WXYZ"
SEED_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
FINAL_ROUND = 6

ENTRANTS_PER_TILE = 256


def generate_tournament_pairings(entries: DataFrame, teams: DataFrame) -> DataFrame:
    """Return all pairs of tournament entrants per league and season, with the lower id first.

    The output is inherently quadratic: 2,278 pairings for 68 entrants. Large tournaments are split
    into tiles and the self-join is keyed by tile pair, which spreads the work across tasks.
    """
    tournament_key = ["season", "league_id"]
    entrants = materialize(
        _with_league(entries.select("season", "team_id").distinct(), teams)
    )
    tile_counts = entrants.groupBy(*tournament_key).agg(
        *to_columns(f"ceil(count(*) / {ENTRANTS_PER_TILE}) AS tiles")
    )
    tiled = join_lookups(entrants, Lookup.of(tile_counts, *tournament_key))
    join_keys = [*tournament_key, "tile1", "tile2"]

    def build_join_side(role: int, other_role: int) -> DataFrame:
        return tiled.selectExpr(
            *tournament_key,
            f"team_id AS team{role}_id",
            f"pmod(xxhash64(team_id), tiles) AS tile{role}",
            f"explode(sequence(0, tiles - 1)) AS tile{other_role}",
        ).repartition(shuffle_partitions(entries.sparkSession), *join_keys)

    return (
        build_join_side(1, 2)
        .join(build_join_side(2, 1), join_keys)
        .where("team1_id < team2_id")
        .selectExpr(
            *tournament_key, "team1_id", "team2_id", f"{MATCHUP_ID} AS matchup_id"
        )
    )


def compute_seed_matchup_win_rates(games: DataFrame, seeds: Lookup) -> DataFrame:
    """Compute the win rate of each seed matchup, using games in which both teams are seeded."""
    return (
        mirror_games(join_game_seeds(games, seeds, how="inner"))
        .groupBy(*to_columns(*team_column_exprs("seed")))
        .agg(
            *to_columns(
                "count(*) AS games",
                "count_if(won) AS wins",
                "avg(int(won)) AS win_rate",
            )
        )
    )


def assign_bracket_slots(
    entries: DataFrame, teams: DataFrame, season: int
) -> DataFrame:
    """Return the season's entrants with their league and bracket ``slot`` (0 to 63)."""
    positions = entries.where(f"season = {season}").selectExpr(
        "team_id",
        f"instr('{REGIONS}', substring(bracket_code, 1, 1)) - 1 AS region",
        f"int(array_position(array{SEED_ORDER}, {SEED})) - 1 AS line",
    )
    slots = positions.where("region >= 0 AND line >= 0").selectExpr(
        "team_id", f"region * {len(SEED_ORDER)} + line AS slot"
    )
    return _with_league(slots.distinct(), teams)


def compute_advancement_probabilities(
    entrants: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute each entrant's exact probability of advancing past each round (0 is the play-in).

    ``predictions`` holds at most one ``pred`` per pair, the probability that ``team1_id`` beats
    ``team2_id``; other games default to 0.5. Two entrants in one slot meet in a play-in game, three
    or more get equal probabilities, and an empty sub-bracket is a bye.

    Survival probabilities within a sub-bracket sum to 1. A team's win probability in a round is
    therefore 0.5 plus its ``edge`` over each predicted opponent, weighted by that opponent's
    survival probability. The cost thus scales with the predictions, not with all entrant pairs.
    """
    entrants = Lookup.of(entrants, "team_id")
    edges = materialize(_compute_prediction_edges(entrants, predictions))
    hot_opponents = estimate_hot_keys(edges, ["opponent_id"])

    state = materialize(
        _with_baseline_probabilities(entrants.table).selectExpr(
            "*", "array(1D) AS survival"
        )
    )
    for round_num in range(FINAL_ROUND + 1):
        reach_prob = f"survival[{round_num}]"
        opponents = state.selectExpr(
            "team_id AS opponent_id", f"{reach_prob} AS reached"
        )
        round_edges = edges.where(f"round_num = {round_num}")
        weighted_edges = (
            salted_join(
                round_edges, opponents, ["opponent_id"], "inner", hot=hot_opponents
            )
            .groupBy("team_id")
            .agg(*to_columns("sum(edge * reached) AS edge"))
        )
        baseline_prob = f"even_odds[{round_num}]"
        win_prob = f"{baseline_prob} + if({baseline_prob} = 0.5D, coalesce(edge, 0), 0)"
        state = materialize(
            state.join(weighted_edges, "team_id", "left")
            .withColumn(
                "survival",
                *to_columns(f"array_append(survival, {reach_prob} * ({win_prob}))"),
            )
            .drop("edge")
        )
    per_round_expr = (
        f"posexplode(slice(survival, 2, {FINAL_ROUND + 1})) AS (round_num, survival)"
    )
    return state.selectExpr("league_id", "team_id", per_round_expr)


def select_optimal_picks(entrants: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Select the consistent bracket that maximizes the expected correct picks in each league.

    ``probabilities`` is the output of ``compute_advancement_probabilities``. Within a slot, only
    the team with the highest expected score through a round can be picked to exit after that round.
    This leaves at most seven candidates per slot regardless of the number of entrants, so each
    league's search fits in a single task.
    """
    survival_by_team = probabilities.groupBy("team_id").agg(
        *to_columns(
            "sort_array(collect_list(struct(round_num, survival))).survival AS survival"
        )
    )
    expected_score = (
        "reduce(slice(survival, 1, last_round + 1), 0D, (total, each) -> total + each)"
    )
    candidates = (
        entrants.join(survival_by_team, "team_id")
        .selectExpr("*", f"explode(sequence(0, {FINAL_ROUND})) AS last_round")
        .groupBy("league_id", "slot", "last_round")
        .agg(*to_columns(f"min(struct(-{expected_score}, team_id, survival)) AS best"))
        .select("league_id", "slot", "best.team_id", "best.survival")
    )
    schema = "league_id bigint, round_num int, block_num int, team_id bigint, survival double"
    return candidates.groupBy("league_id").applyInPandas(_optimize_bracket, schema)


def _optimize_bracket(candidates: pd.DataFrame) -> pd.DataFrame:
    """Find each block's best winner bottom-up, then backtrack from the final to select picks."""
    teams = (
        candidates.drop_duplicates("team_id")
        .sort_values("team_id")
        .reset_index(drop=True)
    )
    survival = np.stack(teams.survival)
    # Expected score of the best picks within a team's block if that team is picked to win it.
    expected_score = pd.Series(0.0, teams.index)
    best_by_round = []
    for round_num in range(FINAL_ROUND + 1):
        block = teams.slot // 2**round_num
        expected_score += survival[:, round_num]
        best_by_round.append(expected_score.groupby(block).idxmax().to_dict())
        expected_score += (block ^ 1).map(expected_score.groupby(block).max()).fillna(0)

    rows, picks = [], {}
    for round_num in reversed(range(FINAL_ROUND + 1)):
        advancing = {teams.slot[pick] >> round_num: pick for pick in picks.values()}
        picks = best_by_round[round_num] | advancing
        rows += [
            (
                teams.league_id[0],
                round_num,
                block,
                teams.team_id[pick],
                survival[pick, round_num],
            )
            for block, pick in picks.items()
        ]
    return pd.DataFrame(rows)


def _with_league(entrants: DataFrame, teams: DataFrame) -> DataFrame:
    leagues = teams.where("league_id IS NOT NULL").select("team_id", "league_id")
    return entrants.join(leagues, "team_id")


def _with_baseline_probabilities(entrants: DataFrame) -> DataFrame:
    """Add ``even_odds``: the entrant's win probability per round if every game were 50/50."""
    slot_key = ["league_id", "slot"]
    slots = (
        entrants.groupBy(*slot_key)
        .agg(*to_columns("count(*) AS sharing"))
        .selectExpr("*", "collect_list(slot) OVER (PARTITION BY league_id) AS taken")
    )
    round_exprs = (
        f"if(exists(taken, other -> {_meeting_round_sql('slot', 'other')} = {round_num}), 0.5D, 1D)"
        for round_num in range(1, FINAL_ROUND + 1)
    )
    baselines = slots.selectExpr(
        *slot_key, f"array(1 / sharing, {', '.join(round_exprs)}) AS even_odds"
    )
    return join_lookups(entrants, Lookup.of(baselines, *slot_key))


def _compute_prediction_edges(entrants: Lookup, predictions: DataFrame) -> DataFrame:
    """Return one row per team and predicted game, with the round and win probability minus 0.5."""
    team_lookups = (
        entrants.on(f"team{role}_id", prefix=f"team{role}_") for role in (1, 2)
    )
    return (
        join_lookups(predictions, *team_lookups, how="inner")
        .where("team1_league_id = team2_league_id")
        .selectExpr(
            f"{_meeting_round_sql('team1_slot', 'team2_slot')} AS round_num",
            "stack(2, team1_id, team2_id, pred - 0.5D, team2_id, team1_id, 0.5D - pred) "
            "AS (team_id, opponent_id, edge)",
        )
    )


def _meeting_round_sql(slot: str, other_slot: str) -> str:
    """Return SQL for the round in which two slots can meet: their highest differing bit."""
    return f"if({slot} = {other_slot}, 0, length(bin({slot} ^ {other_slot})))"
