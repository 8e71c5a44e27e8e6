"""Queries for head-to-head records between teams."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.box_score import CORE_METRICS
from hoopcast.functions.expressions import in_seasons
from hoopcast.operators import head_to_head as pairs
from hoopcast.operators.first_meetings import get_first_game_per_pair
from hoopcast.operators.history import filter_eligible_games
from hoopcast.operators.seeds import (
    join_matchup_seeds,
    build_seed_lookup,
    filter_valid_requests,
)
from hoopcast.settings import AS_WRITTEN, DEFAULTS, Settings
from hoopcast.sources.inputs import Inputs


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's all-time and last-season win rates before the competition season."""
    games = Inputs(spark, data_dir).games.where(in_seasons(DEFAULTS.history_seasons))
    return pairs.compute_head_to_head_rates(games, DEFAULTS.history_seasons[-1])


def request_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request with both seeds and team 1's win rates against team 2."""
    return _join_request_head_to_head(Inputs(spark, data_dir), DEFAULTS)


def request_head_to_head_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request win rates under the legacy game filter and first-row rule, for comparison."""
    return _join_request_head_to_head(Inputs(spark, data_dir), AS_WRITTEN)


def first_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first game per ordered pair, the only one used for legacy team form."""
    inputs = Inputs(spark, data_dir)
    games = inputs.games.where(in_seasons(AS_WRITTEN.history_seasons))
    return get_first_game_per_pair(
        filter_eligible_games(games, inputs.seeds, AS_WRITTEN), CORE_METRICS
    )


def rematch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to the same teams' games in the previous season, to compare outcomes."""
    return pairs.join_previous_season_meetings(Inputs(spark, data_dir).games)


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested teams via common opponents, for pairs with no head-to-head history."""
    inputs = Inputs(spark, data_dir)
    return pairs.compute_common_opponent_rates(
        filter_valid_requests(inputs.requests), inputs.games, DEFAULTS
    )


def _join_request_head_to_head(inputs: Inputs, settings: Settings) -> DataFrame:
    requests = filter_valid_requests(inputs.requests)
    requests_with_seeds = join_matchup_seeds(
        requests, build_seed_lookup(inputs.seeds), settings.default_seed
    )
    games = filter_eligible_games(inputs.games, inputs.seeds, settings)
    return pairs.join_head_to_head(requests_with_seeds, games, settings)
