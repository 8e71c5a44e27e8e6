"""Queries for ranking systems and consensus ranks."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import rankings
from hoopcast.operators.overlap import compute_system_overlap
from hoopcast.operators.sketches import estimate_system_coverage
from hoopcast.settings import DEFAULTS
from hoopcast.sources.inputs import Inputs


def ranking_system_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ranking system's coverage and whether it ranks the full field."""
    return rankings.summarize_systems(
        Inputs(spark, data_dir).rankings, DEFAULTS.field_size
    )


def full_field_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rankings to full-field systems, whose ranks are comparable."""
    return rankings.filter_full_field_systems(
        Inputs(spark, data_dir).rankings, DEFAULTS.field_size
    )


def consensus_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean rank per season across all full-field systems."""
    return rankings.compute_consensus(
        Inputs(spark, data_dir).rankings, DEFAULTS.field_size
    )


def pregame_consensus_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to both teams' point-in-time consensus ranks, avoiding look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    return rankings.join_pregame_ranks(
        inputs.games, inputs.rankings, DEFAULTS.field_size
    )


def final_rank_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's best, worst and median rank across the systems' final rankings."""
    return rankings.compute_final_rank_spread(
        Inputs(spark, data_dir).rankings, DEFAULTS.field_size
    )


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each system's latest ranking predicted the winner of a tournament game."""
    inputs = Inputs(spark, data_dir)
    return rankings.compute_system_accuracy(
        inputs.table("tourney_games"), inputs.rankings
    )


def ranking_system_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise system agreement to find near-duplicates double-counted in the consensus."""
    inputs = Inputs(spark, data_dir)
    return compute_system_overlap(inputs.rankings, inputs.table("teams"))


def approx_system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct teams that each system ranks.

    This helps detect systems that qualify as full-field only because of an outlier rank.
    """
    return estimate_system_coverage(Inputs(spark, data_dir).rankings)
