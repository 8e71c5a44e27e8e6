"""Test input consolidation and forecast refresh against a reference that applies changes in order."""

import numpy as np
import pandas as pd
import pytest
from hoopcast.operators.features import feature_names
from hoopcast.queries import forecasts, loading
from hoopcast.schemas import ENTRY_FIELDS, GAME_FIELDS, PHASES, RANKING_KEY
from hoopcast.settings import DEFAULTS
from hoopcast.sources.csv_inputs import INPUT_KINDS
from tests import brute_force, league
from tests.brute_force import accepted, merged_rankings, read_rows
from tests.support import assert_query_result

KEYS = {
    **dict.fromkeys(PHASES, ("season", "day_num", "w_team_id", "l_team_id")),
    "entries": ("season", "team_id"),
    "rankings": RANKING_KEY,
}


def load_records_before_and_after(data_dir, kind):
    """Return the records of one input kind by key, before and after applying all updates."""

    def index_by_key(rows):
        latest = {"_".join(str(row[name]) for name in KEYS[kind]): row for row in rows}
        return {key: row for key, row in latest.items() if not row.get("is_void")}

    if kind == "rankings":
        return index_by_key(merged_rankings(data_dir, False)), index_by_key(
            merged_rankings(data_dir)
        )
    stored = read_rows(INPUT_KINDS[kind].table, data_dir)
    delivered = sorted(
        accepted(data_dir, kind), key=lambda r: (r["delivered_at"], r["delivery_id"])
    )
    updates = [
        row for row in read_rows("game_updates", data_dir) if row["phase"] == kind
    ]
    updates.sort(key=lambda row: (row["issued_at"], row["update_id"]))
    return index_by_key(stored), index_by_key(stored + delivered + updates)


@pytest.fixture(scope="module")
def corrected_dir(tmp_path_factory):
    """Write the edge-case league with CSVs that conflict with its tables, updates and each other."""
    tables = league.make_edge_case_league()
    games = [
        {**row, "w_fgm": 31, "l_pf": None} for row in tables["regular_games"][10:60]
    ]
    games += [
        league.make_game(2017, 3, 1101, 1102, w_score=score) for score in (91, 90)
    ]
    entries = [
        {**tables["tourney_entries"][0], "bracket_code": code}
        for code in ("Z16", "X09")
    ]
    tables["csv_deliveries"] += [
        league.make_delivery(
            -1, "regular", league.to_csv_text(games, GAME_FIELDS), hours=1
        ),
        league.make_delivery(-2, "entries", league.to_csv_text(entries, ENTRY_FIELDS)),
        league.make_delivery(
            -3, "entries", league.to_csv_text(entries[:1], ENTRY_FIELDS)
        ),
        league.make_delivery(-4, "requests", "ID\n2018_1104_1101\n"),
    ]
    return league.write_tables(tmp_path_factory.mktemp("corrected"), **tables)


def test_consolidation_logs_every_changed_value(spark, corrected_dir):
    expected = []
    for kind, key_cols in KEYS.items():
        old, new = load_records_before_and_after(corrected_dir, kind)
        for key in old.keys() | new.keys():
            change_kind = (
                "insert" if key not in old else "update" if key in new else "delete"
            )
            for name in (
                f.name for f in INPUT_KINDS[kind].fields if f.name not in key_cols
            ):
                values = [records.get(key, {}).get(name) for records in (old, new)]
                if values[0] != values[1]:
                    str_values = [
                        None if value is None else str(value) for value in values
                    ]
                    expected.append((kind, key, name, change_kind, *str_values))
    columns = [
        "input_kind",
        "record_key",
        "column_name",
        "change_kind",
        "old_value",
        "new_value",
    ]
    expected = pd.DataFrame(expected, columns=columns)
    assert expected.input_kind.nunique() == 4 and expected.change_kind.nunique() == 3
    assert_query_result(loading.consolidate_inputs, spark, corrected_dir, expected)


@pytest.fixture(scope="module")
def merged_dir(corrected_dir, tmp_path_factory):
    """Write the tables that result from applying every change in order."""
    tables = {
        INPUT_KINDS[kind].table: list(
            load_records_before_and_after(corrected_dir, kind)[1].values()
        )
        for kind in KEYS
    }
    request_rows = read_rows("matchup_requests", corrected_dir) + accepted(
        corrected_dir, "requests"
    )
    requests = league.requests(*{row["matchup_id"] for row in request_rows})
    data_dir = tmp_path_factory.mktemp("merged")
    return league.write_tables(data_dir, matchup_requests=requests, **tables)


def test_refreshed_forecast_matches_forecast_from_merged_tables(
    spark, corrected_dir, merged_dir
):
    examples = brute_force.request_examples(merged_dir, DEFAULTS)
    c = brute_force.find_best_c(merged_dir, DEFAULTS)
    pred = brute_force.fit_and_predict(examples, merged_dir, DEFAULTS, c)
    expected = examples.rows.assign(c=c, pred=pred)
    expected[feature_names(DEFAULTS)[2:]] = examples.x[:, 2:]
    assert_query_result(forecasts.refresh_forecast, spark, corrected_dir, expected)


def test_releases_separate_effects_of_new_data_and_retraining(
    spark, corrected_dir, merged_dir
):
    old, new = (
        brute_force.request_examples(d, DEFAULTS) for d in (corrected_dir, merged_dir)
    )
    old_c, new_c = (
        brute_force.find_best_c(d, DEFAULTS) for d in (corrected_dir, merged_dir)
    )
    old_preds = brute_force.fit_and_predict(old, corrected_dir, DEFAULTS, old_c)
    old_by_id = dict(zip(old.rows.matchup_id, zip(old.x, old_preds)))
    carried_preds = brute_force.fit_and_predict(new, corrected_dir, DEFAULTS, old_c)
    new_preds = brute_force.fit_and_predict(new, merged_dir, DEFAULTS, new_c)
    expected = []
    for matchup_id, x, carried_pred, new_pred in zip(
        new.rows.matchup_id, new.x, carried_preds, new_preds
    ):
        row = {
            "matchup_id": matchup_id,
            "is_new": matchup_id not in old_by_id,
            "old_c": old_c,
            "new_c": new_c,
        }
        if matchup_id in old_by_id:
            old_x, row["old_pred"] = old_by_id[matchup_id]
            row["changed_features"] = sum(
                ~np.isclose(x, old_x, 0, 1e-9, equal_nan=True)
            )
        expected.append(row | {"carried_pred": carried_pred, "new_pred": new_pred})
    assert {None, 0} < {row.get("changed_features") for row in expected}
    assert_query_result(forecasts.forecast_releases, spark, corrected_dir, expected)
