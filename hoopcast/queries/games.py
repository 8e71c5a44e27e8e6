"""Queries for the labelled game history and data quality checks on its inputs."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import history, quality
from hoopcast.operators.rankings import get_consensus_ranks
from hoopcast.operators.seeds import build_seed_lookup
from hoopcast.operators.sketches import estimate_history_coverage
from hoopcast.runtime import new_scratch_folder
from hoopcast.settings import AS_WRITTEN, DEFAULTS
from hoopcast.sources.inputs import Inputs
from hoopcast.sources.outputs import write_history


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per team per game, with seeds and a label, to a table partitioned by season."""
    inputs = Inputs(spark, data_dir)
    history_df = history.build_labelled_history(
        inputs.games, build_seed_lookup(inputs.seeds), DEFAULTS
    )
    return write_history(history_df, new_scratch_folder(spark, "history"))


def build_history_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy history, which omits games lost by unseeded teams and losers' own fouls."""
    inputs = Inputs(spark, data_dir)
    return history.build_labelled_history(
        inputs.games, build_seed_lookup(inputs.seeds), AS_WRITTEN
    )


def validate_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with incomplete, invalid or duplicate box scores and the rules they violate."""
    return quality.broken_rules(Inputs(spark, data_dir).games)


def input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teams missing a seed, rank or history in each season, as a pre-run check."""
    inputs = Inputs(spark, data_dir)
    ranks = get_consensus_ranks(inputs.rankings, DEFAULTS.field_size)
    return quality.season_coverage(
        inputs.games, inputs.seeds, ranks, DEFAULTS.first_season
    )


def approx_history_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct teams and pairs in the history before each season."""
    return estimate_history_coverage(Inputs(spark, data_dir).games, DEFAULTS)
