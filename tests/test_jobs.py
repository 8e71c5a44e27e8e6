"""End-to-end tests for the batch jobs: command-line runs, CSV inputs and reruns."""

import csv

import pandas as pd
import pyarrow.compute as pc
import pytest
from hoopcast.queries import features
from hoopcast.settings import Settings
from hoopcast.sources.csv_inputs import INPUT_KINDS
from hoopcast.sources.inputs import Inputs
from tests import brute_force, league
from tests.support import assert_same_rows, expected


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the edge-case league as two CSVs per table, the second via pandas with reversed columns."""
    folder = tmp_path_factory.mktemp("csv")
    tables = league.make_edge_case_league()
    for kind in INPUT_KINDS.values():
        rows = tables[kind.table]
        table_dir = folder / f"{kind.table}.csv"
        table_dir.mkdir()
        (table_dir / "a.csv").write_bytes(
            league.to_csv_text(rows[::2], kind.fields).encode()
        )
        headers = {field.name: field.header for field in kind.fields[::-1]}
        pdf = pd.DataFrame(rows, columns=list(headers)).rename(columns=headers)[1::2]
        pdf.to_csv(
            table_dir / "b c.csv",
            index=False,
            lineterminator="\r\n",
            encoding="utf-8-sig",
        )
    assert b".0," in (folder / "regular_games.csv" / "b c.csv").read_bytes()
    return str(folder)


def read_written_rows(result_dir, expected_header):
    rows = []
    for path in result_dir.glob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == expected_header
        rows += data_rows
    return sorted(rows)


def check_predictions(folder, data_dir, settings, c):
    requests = brute_force.request_examples(data_dir, settings)
    expected_rows = zip(
        requests.rows.matchup_id,
        brute_force.fit_and_predict(requests, data_dir, settings, c),
    )
    expected_ids, expected_preds = zip(*sorted(expected_rows))
    ids, preds = zip(*read_written_rows(folder / "predictions", ["ID", "Pred"]))
    assert ids == expected_ids
    assert [float(pred or "nan") for pred in preds] == pytest.approx(
        expected_preds, nan_ok=True
    )


def test_prediction_season_games_do_not_leak_into_features(spark, odd_dir, tmp_path):
    tables = league.make_edge_case_league()
    prior_games = [row for row in tables["regular_games"] if row["season"] != 2018]
    tables["regular_games"] = prior_games[::-1]
    tables["tourney_games"].append(league.make_game(2018, 140, 1102, 1101))
    actual_df = features.matchup_features(
        spark, league.write_tables(tmp_path, **tables)
    )
    expected_rows = expected("matchup_features", odd_dir)
    assert_same_rows(
        actual_df.where("season = 2018"),
        expected_rows.filter(pc.field("season") == 2018),
    )


def test_large_csv_file_is_split_without_losing_lines(spark, tmp_path):
    # The last line is synthetic, with an intentionally invalid seed code.
    lines = [
        "team_id,Seed,season",
        *(f"{team},W01,2018" for team in range(3000)),
        "1,Wxx,2018",
    ]
    (tmp_path / "tourney_entries.csv").write_text("\n".join(lines))
    inputs = Inputs(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        team_ids = sorted(
            row.team_id for row in inputs.table("tourney_entries").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert team_ids == list(range(3000))
    assert inputs.rejected_lines().collect() == [
        ("tourney_entries", "1,Wxx,2018", "bad_code")
    ]
    with pytest.raises(FileNotFoundError, match="team_rankings"):
        inputs.table("team_rankings")


@pytest.mark.parametrize(
    "choices",
    [
        {"predict_season": 2019},
        {"predict_season": 2004},
        {"train_offset": -1},
        {"metrics": ("pts", "height")},
        {"phases": ()},
        {"semantics": "other"},
        {"folds": 1},
        {"c_grid": (0.0,)},
    ],
)
def test_invalid_settings_are_rejected(choices):
    with pytest.raises(ValueError):
        Settings(**choices)
