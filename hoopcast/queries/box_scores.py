"""Box-score metrics per game, team and season. The formulas are in ``functions.box_score``."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.box_score import ALL_METRICS, CORE_METRICS
from hoopcast.functions.expressions import in_seasons
from hoopcast.operators import season_stats
from hoopcast.operators.history import explode_team_games
from hoopcast.operators.rankings import get_consensus_ranks
from hoopcast.operators.sketches import estimate_metric_percentiles
from hoopcast.settings import DEFAULTS
from hoopcast.sources.inputs import Inputs


def game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, possessions and offensive, defensive and net rating per team and game."""
    metrics = ["pts", "side_pos", "pos", "off_rtg", "def_rtg", "net_rtg"]
    return explode_team_games(Inputs(spark, data_dir).games, metrics)


def shooting_and_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assist and turnover ratios and three shooting metrics per team and game."""
    return explode_team_games(
        Inputs(spark, data_dir).games, ["astr", "tor", "tsp", "efgp", "ftar"]
    )


def rebound_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's share of the offensive, defensive and total rebounds per game."""
    return explode_team_games(Inputs(spark, data_dir).games, ["orp", "drp", "rp"])


def impact_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, impact and impact share per team and game, the inputs to team form."""
    return explode_team_games(Inputs(spark, data_dir).games, ["pts", "impact", "pie"])


def team_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-loss record and the means of all 14 metrics per team and season."""
    return season_stats.compute_team_season_means(
        Inputs(spark, data_dir).games, ALL_METRICS
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by mean net rating in each league and season."""
    inputs = Inputs(spark, data_dir)
    return season_stats.get_league_leaders(
        inputs.games, inputs.table("teams"), "net_rtg", places=10
    )


def scoring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean scoring, pace and shooting by season and phase, to check for drift over time."""
    metrics = ["pts", "pos", "off_rtg", "efgp", "tor"]
    return season_stats.compute_phase_means(Inputs(spark, data_dir).games, metrics)


def winner_loser_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare winners and losers on each of the 14 metrics, to guide feature selection."""
    games = Inputs(spark, data_dir).games.where(in_seasons(DEFAULTS.history_seasons))
    return season_stats.compare_winners_and_losers(games, ALL_METRICS)


def games_against_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical game to the team's all-time means and head-to-head record."""
    games = Inputs(spark, data_dir).games.where(in_seasons(DEFAULTS.history_seasons))
    return season_stats.join_all_time_means(games, CORE_METRICS)


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season strength of schedule, by opponent win rate and consensus rank."""
    inputs = Inputs(spark, data_dir)
    ranks = get_consensus_ranks(inputs.rankings, DEFAULTS.field_size)
    return season_stats.compute_opponent_strength(inputs.regular_games, ranks)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every metric per season, to show typical values and outliers."""
    return estimate_metric_percentiles(Inputs(spark, data_dir).games, ALL_METRICS)
