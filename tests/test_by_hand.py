"""Test reports against hand-computed values on a tiny synthetic league."""

from math import log

import pytest

from hoopcast.queries import (
    box_scores,
    features,
    forecasts,
    form,
    head_to_head,
    rankings,
)
from tests.league import (
    MID_BOX_SCORE,
    make_entry,
    make_game,
    make_ranking,
    requests,
    write_tables,
)


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write the tiny league's tables. By default, winners score 80 points and losers score 60."""
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        regular_games=[
            make_game(2016, 5, 1, 2),
            make_game(2017, 10, 1, 3),
            make_game(2017, 40, 3, 1),
            make_game(2017, 40, 1, 4, won_with=MID_BOX_SCORE),
            make_game(2017, 41, 2, 3),
            make_game(2017, 70, 4, 1),
            make_game(2017, 71, 4, 2),
        ],
        tourney_games=[
            make_game(2016, 140, 2, 1),
            make_game(2017, 140, 1, 2),
            make_game(2017, 141, 1, 3),
        ],
        tourney_entries=[
            *(make_entry(2016, 2, "W01"), make_entry(2016, 1, "W02")),
            *(make_entry(2017, 1, "W01"), make_entry(2017, 2, "W02")),
        ],
        team_rankings=[
            *(make_ranking(2017, 1, system, 9, 351) for system in "AB"),
            *(
                make_ranking(2017, 10, "A", 1, 50),
                make_ranking(2017, 133, "A", 1, 10),
                make_ranking(2017, 133, "A", 1, 12),
            ),
            *(make_ranking(2017, 133, "A", 2, 11), make_ranking(2017, 133, "A", 3, 10)),
            *(
                make_ranking(2017, 133, "B", 1, 28),
                make_ranking(2017, 133, "B", 2, 5),
                make_ranking(2017, 140, "B", 1, 3),
            ),
            *(
                make_ranking(2017, 133, "short", 1, 1),
                make_ranking(2017, 133, "short", 3, 2),
            ),
        ],
        matchup_requests=requests("2018_1_2", "2017_1_2", "2016_1_2"),
    )


def rows(df, condition, *columns):
    return sorted(
        df.where(condition).selectExpr(*columns or ["*"]).collect(), key=tuple
    )


def test_common_opponents(spark, tiny_dir):
    # Team 1 won 2 of 3 against team 3 and 1 of 2 against team 4; team 2 beat 3 and lost to 4.
    assert rows(head_to_head.common_opponents(spark, tiny_dir), "season > 2016") == [
        (2017, 1, 2, 0, None, None),
        (2018, 1, 2, 2, pytest.approx((2 / 3 + 1 / 2) / 2), 0.5),
    ]


def test_schedule_strength(spark, tiny_dir):
    # Excluding games against team 1, team 3 won none and team 4 won all. Only team 3 is ranked: 10.
    # Excluding games against team 3, team 1 (played twice) won half and team 2 won none. Their mean
    # ranks are (50 + 10 + 12 + 28 + 3) / 5 and (11 + 5) / 2.
    result_df = box_scores.schedule_strength(spark, tiny_dir)
    assert rows(result_df, "team_id IN (1, 3)") == [
        (2016, 1, 1, 1.0, None, None),
        (2017, 1, 4, 0.5, 0.5, 10.0),
        pytest.approx((2017, 3, 3, 1 / 3, 1 / 3, (2 * 20.6 + 8) / 3)),
    ]


def test_ranking_system_accuracy(spark, tiny_dir):
    # A ranks team 1 at 10: ahead of team 2 and tied with team 3. B's day 140 ranking is too late.
    assert rows(rankings.ranking_system_accuracy(spark, tiny_dir), "true") == [
        ("A", 2, 1, 1, 0.75),
        ("B", 1, 0, 0, 0.0),
        ("short", 1, 1, 0, 1.0),
    ]


def test_pregame_consensus_rank(spark, tiny_dir):
    result_df = rankings.pregame_consensus_rank(spark, tiny_dir)
    columns = ("day_num", "w_rank", "w_rank_rows", "l_rank", "l_rank_rows")
    assert rows(result_df, "season = 2017 AND w_team_id = 1", *columns) == [
        (10, None, 0, None, 0),
        (40, 50.0, 1, None, 0),
        (140, 25.0, 4, 8.0, 2),
        (141, 20.6, 5, 10.0, 1),
    ]


def test_final_rank_spread(spark, tiny_dir):
    assert rows(rankings.final_rank_spread(spark, tiny_dir), "team_id < 9") == [
        (2017, 1, 2, 3, 10, 6.5),
        (2017, 2, 2, 5, 11, 8.0),
        (2017, 3, 1, 10, 10, 10.0),
    ]


def test_rolling_team_form(spark, tiny_dir):
    # The window for both day 40 games contains only day 10. The window for day 70 contains the two
    # day 40 games: a loss with 60 points and a win with 70.
    columns = ("day_num", "recent_games", "recent_win_rate", "recent_pts")
    result_df = form.rolling_team_form(spark, tiny_dir)
    assert rows(result_df, "season = 2017 AND team_id = 1", *columns) == [
        (10, 0, None, None),
        (40, 1, 1.0, 80.0),
        (40, 1, 1.0, 80.0),
        (70, 2, 0.5, 65.0),
        (140, 0, None, None),
        (141, 1, 1.0, 80.0),
    ]


def test_rematch_results(spark, tiny_dir):
    columns = ("day_num", "result", "last_phase", "last_day_num", "last_result")
    result_df = head_to_head.rematch_results(spark, tiny_dir)
    assert rows(
        result_df, "season = 2017 AND phase = 'tourney' AND team_id = 1", *columns
    ) == [
        (140, 1.0, "regular", 5, 1.0),
        (140, 1.0, "tourney", 140, 0.0),
        (141, 1.0, None, None, None),
    ]


def test_baseline_log_loss(spark, tiny_dir):
    # Teams 1 and 2 each won once in 2016, giving even odds. Seed 1 beat seed 2 once, giving 2 / 3.
    assert rows(forecasts.baseline_log_loss(spark, tiny_dir), "season = 2017") == [
        (2017, "even", 4, pytest.approx(log(2))),
        (2017, "head_to_head", 4, pytest.approx(log(2))),
        (2017, "seed_pair", 4, pytest.approx((log(3 / 2) + log(2)) / 2)),
    ]


def test_legacy_rates_use_prediction_season_regardless_of_request_id(spark, tiny_dir):
    # Before 2018, team 1 won two of its three games against team 2, including the one in 2017.
    queries = (
        head_to_head.request_head_to_head_as_written,
        features.matchup_features_as_written,
    )
    for query in queries:
        rates = rows(
            query(spark, tiny_dir), "season = 2016", "result_mean", "result_last"
        )
        assert rates == [(2 / 3, 1.0)]
