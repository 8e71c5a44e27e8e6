"""Tests for common-opponent rates when many requests involve the same teams."""

import pytest

from hoopcast.operators import head_to_head
from hoopcast.settings import DEFAULTS
from tests.costs import costing


def check_rates(spark, n_teams, n_opponents):
    """Check the rates when team t plays the first ``n_opponents + t`` opponents and beats the first t."""
    teams = spark.range(n_teams).toDF("t")
    pairings = teams.crossJoin(spark.range(n_opponents + n_teams)).where(
        f"id < {n_opponents} + t"
    )
    games = pairings.selectExpr(
        *("'regular' AS phase", "2017 AS season", "1 AS day_num"),
        *(
            "if(id < t, t, id + 500) AS w_team_id",
            "if(id < t, id + 500, t) AS l_team_id",
        ),
    )
    requests = teams.crossJoin(spark.range(n_teams)).selectExpr(
        "2018 AS season", "t AS team1_id", "id AS team2_id"
    )
    with costing(spark) as cost:
        rates_df = head_to_head.compute_common_opponent_rates(requests, games, DEFAULTS)
        rows = rates_df.collect()
    assert len({row[:3] for row in rows}) == len(rows) == n_teams**2
    for _, team1_id, team2_id, *actual in rows:
        n_common = n_opponents + min(team1_id, team2_id)
        assert actual == pytest.approx(
            [n_common, team1_id / n_common, team2_id / n_common]
        )
    return cost


def test_avoids_shuffling_a_row_per_request_and_opponent(spark, as_if_large):
    assert check_rates(spark, 80, 100).shuffled_bytes < 5 * 80**2 * 100


def test_handles_teams_exceeding_max_cell_opponents(spark, monkeypatch):
    monkeypatch.setattr(head_to_head, "MAX_CELL_OPPONENTS", 8)
    monkeypatch.setattr(head_to_head, "REQUESTS_PER_CELL", 2)
    check_rates(spark, 5, 6)
