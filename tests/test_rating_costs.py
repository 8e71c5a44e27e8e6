"""Ratings run in a fixed number of Spark jobs, unless a season is too large for a single task."""

import pytest

from hoopcast.queries import ratings as queries
from tests.costs import costing
from tests.league import (
    GUEST_TEAM_ID,
    HIGH_BOX_SCORE,
    MID_BOX_SCORE,
    make_game,
    write_tables,
)
from tests.test_ratings import check_adjusted, check_elo, check_strengths

MAX_SPARK_JOBS = 10


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a long season whose teams form a chain, so ratings take many iterations to propagate."""
    games = [
        make_game(2018, day, day + 1, day + 2, HIGH_BOX_SCORE, MID_BOX_SCORE)
        for day in range(40)
    ]
    return write_tables(tmp_path_factory.mktemp("chain"), regular_games=games)


@pytest.fixture
def mixed_dir(tmp_path, monkeypatch):
    """Write one season that fits in a single task and one that does not."""
    monkeypatch.setattr("hoopcast.operators.schedules.GAMES_PER_TASK", 2)
    games = [
        make_game(2017, 1, 1, 2, HIGH_BOX_SCORE, MID_BOX_SCORE),
        make_game(2017, 2, 2, 2),
    ]
    games += [
        make_game(2018, 1, team, GUEST_TEAM_ID, HIGH_BOX_SCORE, MID_BOX_SCORE)
        for team in (1, 2, 3)
    ]
    return write_tables(tmp_path, regular_games=games)


def test_adjusted_net_rating_stores_no_per_iteration_state(spark, chain_dir):
    with costing(spark) as cost:
        ratings_df = queries.adjusted_net_rating(spark, chain_dir)
    check_adjusted(ratings_df, chain_dir)
    assert cost.jobs <= MAX_SPARK_JOBS and cost.stored_bytes < 10_000


def test_adjusted_net_rating_with_mixed_season_sizes(spark, mixed_dir):
    check_adjusted(queries.adjusted_net_rating(spark, mixed_dir), mixed_dir)


def test_paired_strength_stores_no_per_iteration_state(spark, chain_dir):
    with costing(spark) as cost:
        ratings_df = queries.paired_strength(spark, chain_dir)
    check_strengths(ratings_df, chain_dir)
    assert cost.jobs <= MAX_SPARK_JOBS and cost.stored_bytes < 10_000


def test_elo_does_not_run_a_job_per_day(spark, chain_dir):
    with costing(spark) as cost:
        ratings_df = queries.elo_ratings(spark, chain_dir)
    check_elo(ratings_df, chain_dir)
    assert cost.jobs <= MAX_SPARK_JOBS


def test_elo_with_mixed_season_sizes(spark, mixed_dir):
    check_elo(queries.elo_ratings(spark, mixed_dir), mixed_dir)
