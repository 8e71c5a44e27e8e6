"""Test that reading a large keyed table limits the search for changed keys to their key range."""

import re

from hoopcast.runtime import create_local_df
from hoopcast.sources.stores import KeyedTable

SCHEMA = "season int, name string, wins int"


def test_read_pushes_down_key_range_of_changes(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("hoopcast.sources.stores.SMALL_TABLE_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["season", "name"])
    unchanged = [
        (2016, "a", 0),
        (2017, "b", 0),
        (2018, None, 0),
        (2019, "a", 0),
        (None, "a", 0),
    ]
    table.create(create_local_df(spark, [*unchanged, (2017, "a", 0)], SCHEMA))
    table.upsert(create_local_df(spark, [], SCHEMA))
    assert table.read().count() == len(unchanged) + 1

    changes = [(2017, "a", 1), (2018, "a", 1), (None, "b", 1)]
    table.upsert(create_local_df(spark, changes, SCHEMA))
    current_df = table.read()
    current_df.explain("formatted")
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(season,2017\), LessThanOrEqual\(season,2018\)"
    assert re.search(pushdown_pattern, capsys.readouterr().out)
    assert sorted(map(tuple, current_df.collect()), key=str) == sorted(
        unchanged + changes, key=str
    )
