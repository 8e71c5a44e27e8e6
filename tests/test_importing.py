"""Tests for all-or-nothing import of CSV exports. All data is synthetic, including any corruption."""

import pytest
from hoopcast.runtime import session_settings
from hoopcast.schemas import GAME_FIELDS
from hoopcast.sources.inputs import Inputs
from tests import league

GAMES_CSV = league.to_csv_text([league.make_game(2018, 1, 1, 2)], GAME_FIELDS)
RANKINGS_HEADER = "Season,RankingDayNum,SystemName,TeamID,OrdinalRank\n"


def make_export_inputs(spark, folder, ranking_lines):
    csv_by_table = {
        "regular_games": GAMES_CSV,
        "tourney_games": GAMES_CSV,
        "team_rankings": RANKINGS_HEADER + ranking_lines,
    }
    for name, text in csv_by_table.items():
        (folder / f"{name}.csv").write_text(text)
    return Inputs(spark, str(folder))


def test_quoted_fields_can_span_lines_and_input_splits(spark, tmp_path):
    names = ["plain", "two\nlines", '"\n\n"",\n', "long\n" * 200] * 8
    escaped_names = (name.replace('"', '""') for name in names)
    lines = "".join(
        f'2018,1,"{name}",{team},1\n' for team, name in enumerate(escaped_names)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rankings_df = make_export_inputs(spark, tmp_path, lines).rankings
    assert sorted(rankings_df.select("team_id", "system_name").collect()) == list(
        enumerate(names)
    )
