"""Test features against hand-computed values for nine games, under both semantics."""

from dataclasses import replace

import pytest

from hoopcast.functions.box_score import FORMULAS
from hoopcast.functions.scoring import log_loss, strict_mean
from hoopcast.operators.history import explode_team_games
from hoopcast.operators.scaling import Scaler
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import create_local_df
from hoopcast.settings import Semantics, Settings
from hoopcast.sources.inputs import Inputs
from tests.league import (
    HIGH_BOX_SCORE,
    LOW_BOX_SCORE,
    MID_BOX_SCORE,
    make_entry,
    make_game,
    make_ranking,
    requests,
    write_tables,
)

# D is never seeded, and E is seeded only in 2018 and has no games.
A, B, C, D, E = range(1101, 1106)
SETTINGS = Settings(first_season=2015, field_size=5)

# Expected values before imputation: (team 1, team 2, feature, corrected value, as-written value).
FEATURES = [
    (A, B, "result_mean", 0.4, 0.4),
    (A, B, "result_last", 1 / 3, 1),
    (B, A, "result_last", 2 / 3, 1),
    (A, C, "result_last", 0, 0),
    (C, B, "result_mean", 0.5, 0.5),
    (A, D, "result_mean", 1, 0.5),
    (A, D, "team2_seed", 8, 8),
    (A, C, "team2_seed", 16, 16),
    (A, B, "team1_pts_mean", 70, 75),
    (A, B, "team1_pts_last", 70, None),
    (C, B, "team1_pts_mean2", 70, 80),
    (A, B, "team1_pie_mean", 0.527371, 0.772152),
    (B, A, "team2_pie_mean", 0.527371, 0.435185),
    (C, B, "team1_pie_last", 0.276923, None),
    (A, E, "team1_ordinal_rank", 2, 2),
    (A, E, "team2_ordinal_rank", 5, None),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    bracket_codes = {A: "W01", B: "X08", C: "Y16a"}
    ranks_by_system = {
        "X": [(A, 1), (A, 2), (E, 5)],
        "Y": [(A, 3), (E, 5)],
        "too short": [(A, 1)],
        "too long": [(A, 5), (E, 6)],
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        tourney_games=[make_game(2015, 136, A, B, HIGH_BOX_SCORE, LOW_BOX_SCORE)],
        regular_games=[
            make_game(2016, 10, B, A, MID_BOX_SCORE, LOW_BOX_SCORE),
            make_game(2016, 20, C, A, HIGH_BOX_SCORE, MID_BOX_SCORE),
            make_game(2017, 10, B, A, HIGH_BOX_SCORE, MID_BOX_SCORE),
            make_game(2017, 20, A, B, MID_BOX_SCORE, LOW_BOX_SCORE),
            make_game(2017, 30, B, A, MID_BOX_SCORE, LOW_BOX_SCORE),
            make_game(2017, 40, D, C, MID_BOX_SCORE, LOW_BOX_SCORE),
            make_game(2017, 50, A, D, HIGH_BOX_SCORE, LOW_BOX_SCORE),
            make_game(2018, 10, A, C, HIGH_BOX_SCORE, LOW_BOX_SCORE),
        ],
        tourney_entries=[make_entry(2018, E, "Z12")]
        + [
            make_entry(season, *entry)
            for season in range(2015, 2019)
            for entry in bracket_codes.items()
        ],
        team_rankings=[
            make_ranking(2018, 1, name, *row)
            for name, rows in ranks_by_system.items()
            for row in rows
        ],
        matchup_requests=requests(
            *{f"2018_{team1}_{team2}" for team1, team2, *_ in FEATURES}
        ),
    )
    return Inputs(spark, data_dir)


@pytest.mark.parametrize("semantics", Semantics)
def test_features_match_hand_computed_values(inputs, semantics):
    plan = FeaturePlan(inputs, replace(SETTINGS, semantics=semantics))
    unimputed_df = plan.tables(plan.requests).join(plan.requests)
    rows_by_pair = {(row.team1_id, row.team2_id): row for row in unimputed_df.collect()}
    for team1, team2, feature, corrected, as_written in FEATURES:
        expected = corrected if semantics is Semantics.CORRECTED else as_written
        assert rows_by_pair[team1, team2][feature] == pytest.approx(
            expected, abs=1e-6
        ), feature


def test_first_game_metrics_match_hand_computed_values(inputs):
    winner_row = (
        explode_team_games(inputs.games, list(FORMULAS))
        .where("season = 2015 AND result = 1")
        .first()
    )
    expected = {
        "pts": 80,
        "side_pos": 72,
        "pos": 69.6,
        "off_rtg": 114.942529,
        "def_rtg": 86.206897,
        "net_rtg": 28.735632,
        "astr": 15,
        "tor": 14,
        "tsp": 56.338028,
        "efgp": 0.566667,
        "ftar": 0.416667,
        "orp": 0.333333,
        "drp": 0.675676,
        "rp": 0.522388,
        "impact": 61,
        "pie": 0.772152,
    }
    assert {name: winner_row[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_scaler_maps_constant_column_to_zero_and_preserves_nulls(spark):
    rows = [(2, 7.0, None), (4, 7.0, None), (6, None, None)]
    df = create_local_df(spark, rows, "rising int, constant double, unknown double")
    rising, constant, unknown = zip(*Scaler.fit(df, df.columns).transform(df).collect())
    assert rising == pytest.approx((0, 0.5, 1), abs=1e-12)
    assert (constant, unknown) == ((0, 0, None), (None, None, None))


@pytest.mark.parametrize(
    "scored, loss",
    [
        ([(1, 0.8), (0, 0.4)], 0.366985),
        ([(1, 0)], 34.538776),
        ([(1, 0.8), (0, None)], None),
    ],
)
def test_log_loss(spark, scored, loss):
    df = create_local_df(spark, scored, "result double, pred double")
    assert df.selectExpr(strict_mean(log_loss())).first()[0] == pytest.approx(
        loss, abs=1e-6
    )
