"""Queries for regular-season ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import ratings
from hoopcast.operators.elo import elo
from hoopcast.sources.inputs import Inputs


def adjusted_net_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted net rating, iterating until convergence."""
    return ratings.compute_adjusted_margins(Inputs(spark, data_dir).regular_games)


def paired_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a paired-comparison strength per team and season from wins and losses alone.

    The strengths give win odds even for teams that have never played each other.
    """
    return ratings.paired_strengths(Inputs(spark, data_dir).regular_games)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating after each regular season, weighting recent results more."""
    return elo(Inputs(spark, data_dir).regular_games)
