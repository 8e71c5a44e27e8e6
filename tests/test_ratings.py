"""Test season ratings against directly computed reference solutions."""

import re

import numpy as np
import pytest

from hoopcast.operators import elo, ratings
from hoopcast.queries import ratings as queries
from hoopcast.runtime import LoopState
from hoopcast.sources.inputs import Inputs
from tests import brute_force
from tests.columns import EXPECTED_SCHEMAS
from tests.league import (
    GUEST_TEAM_ID,
    HIGH_BOX_SCORE,
    MID_BOX_SCORE,
    make_game,
    write_tables,
)
from tests.support import assert_schema, assert_same_values


@pytest.fixture(scope="module")
def short_dir(tmp_path_factory):
    """Write two seasons with several matchups and one season with a single game."""
    games = [
        *(
            make_game(2017, day, team, GUEST_TEAM_ID)
            for day in range(4)
            for team in (1, 2, 3)
        ),
        make_game(2017, 1, 1, 1),
        make_game(2017, 4, GUEST_TEAM_ID, 4, w_fga=None),
        *[make_game(2018, 0, 1, 2, HIGH_BOX_SCORE, MID_BOX_SCORE)] * 3,
        make_game(2018, 5, 2, 1),
        make_game(2018, 5, 3, 3),
        make_game(2016, 9, 1, 2),
    ]
    return write_tables(tmp_path_factory.mktemp("short"), regular_games=games)


def check_adjusted(rated, data_dir):
    expected = [
        {
            "season": season,
            "team_id": team,
            "games": team_games.net_rtg[team_games.team_id == team].count(),
            "adjusted_rating": rating,
        }
        for season, team_games in brute_force.iter_regular_seasons(data_dir)
        for team, rating in brute_force.adjusted_ratings(team_games).items()
    ]
    assert_same_values(rated, expected, EXPECTED_SCHEMAS["adjusted_net_rating"])


def check_elo(rated, data_dir):
    expected = [
        {
            "season": season,
            "team_id": team,
            "games": sum(team_games.team_id == team),
            "rating": rating,
        }
        for season, team_games in brute_force.iter_regular_seasons(data_dir)
        for team, rating in brute_force.elo_ratings(team_games).items()
    ]
    assert_same_values(rated, expected, EXPECTED_SCHEMAS["elo_ratings"])


def check_strengths(rated, data_dir):
    """Check the unique optimum: expected wins equal actual wins, including the two pseudo-games."""
    assert_schema(rated, EXPECTED_SCHEMAS["paired_strength"])
    rated = rated.toPandas().set_index(["season", "team_id"]).sort_index()
    seasons = brute_force.iter_regular_seasons(data_dir)
    assert len(rated) == seasons.team_id.nunique().sum()
    for season, team_games in seasons:
        teams = rated.loc[season]
        strength = team_games.team_id.map(teams.strength)
        opp_strength = team_games.opponent_id.map(teams.strength)
        win_probs = (strength / (strength + opp_strength)).groupby(team_games.team_id)
        assert list(teams.games) == list(win_probs.size())
        assert list(teams.wins) == list(team_games.groupby("team_id").result.sum())
        expected_wins = win_probs.sum() + 2 * teams.strength / (teams.strength + 1)
        np.testing.assert_allclose(expected_wins, teams.wins + 1, rtol=1e-8)


def test_adjusted_net_rating(spark, odd_dir):
    check_adjusted(queries.adjusted_net_rating(spark, odd_dir), odd_dir)


def test_paired_strength(spark, odd_dir):
    check_strengths(queries.paired_strength(spark, odd_dir), odd_dir)


def test_elo(spark, odd_dir):
    check_elo(queries.elo_ratings(spark, odd_dir), odd_dir)


@pytest.mark.parametrize(
    "query, check",
    [
        (queries.adjusted_net_rating, check_adjusted),
        (queries.paired_strength, check_strengths),
        (queries.elo_ratings, check_elo),
    ],
)
def test_ratings_with_skewed_team_split_across_tasks(
    spark, short_dir, as_if_large, query, check
):
    check(query(spark, short_dir), short_dir)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_loop_state_keeps_plan_size_estimate_bounded(spark, capsys):
    loop_state = LoopState(spark, "doubling")
    state_df = spark.range(3).selectExpr("id", "1 AS n")
    for _ in range(6):
        joined_df = state_df.join(state_df.withColumnRenamed("n", "m"), "id")
        state_df = loop_state.store(joined_df.selectExpr("id", "n + m AS n"))
    assert sorted(state_df.collect()) == [(0, 64), (1, 64), (2, 64)]
    state_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


def test_warns_when_ratings_do_not_converge(spark, short_dir, monkeypatch):
    monkeypatch.setattr(ratings, "MAX_NEWTON_STEPS", 1)
    with pytest.warns(ratings.ConvergenceWarning):
        queries.paired_strength(spark, short_dir)


@pytest.mark.parametrize(
    "module, rate", [(elo, elo.elo), (ratings, ratings.paired_strengths)]
)
def test_iteration_does_not_modify_caller_session_conf(
    spark, tmp_path, monkeypatch, module, rate
):
    inputs = Inputs(
        spark, write_tables(tmp_path, regular_games=[make_game(2018, 1, 1, 2)])
    )
    initial_conf = spark.conf.getAll
    observed_confs = []
    materialize = module.materialize
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: observed_confs.append(spark.conf.getAll) or materialize(df),
    )
    ratings_df = rate(inputs.regular_games)
    assert ratings_df.sparkSession is spark and ratings_df.count() == 2
    assert len(observed_confs) > 1 and all(
        conf == initial_conf for conf in observed_confs
    )
