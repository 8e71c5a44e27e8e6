"""Queries for tournament entries, seeds and matchup requests."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.expressions import in_seasons
from hoopcast.operators import bracket, seeds
from hoopcast.runtime import materialize, new_scratch_folder
from hoopcast.settings import DEFAULTS
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.outputs import write_requests


def team_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tournament entry's bracket code into region, seed and play-in marker."""
    return seeds.parse_seeds(Inputs(spark, data_dir).table("tourney_entries"))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's season and teams, join their seeds and flag malformed IDs."""
    inputs = Inputs(spark, data_dir)
    parsed_df = seeds.parse_matchup_ids(inputs.requests)
    return seeds.join_matchup_seeds(
        parsed_df, seeds.build_seed_lookup(inputs.seeds), DEFAULTS.default_seed
    )


def possible_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all possible tournament pairings per league and write them as a request file."""
    inputs = Inputs(spark, data_dir)
    entries = inputs.table("tourney_entries")
    teams = inputs.table("teams")
    pairings = materialize(bracket.generate_tournament_pairings(entries, teams))
    write_requests(pairings, new_scratch_folder(spark, "requests"))
    return pairings


def seed_matchup_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate for each seed matchup in past tournaments."""
    inputs = Inputs(spark, data_dir)
    games = inputs.table("tourney_games").where(in_seasons(DEFAULTS.history_seasons))
    return bracket.compute_seed_matchup_win_rates(
        games, seeds.build_seed_lookup(inputs.seeds)
    )
