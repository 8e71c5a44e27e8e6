"""Tests for loading delivered files and merging corrections, including interruptions and reruns."""

from collections import Counter
from itertools import product

import pytest

from hoopcast.functions.csv_text import fields
from hoopcast.queries import loading, streams
from hoopcast.runtime import create_local_df
from hoopcast.sources.csv_inputs import INPUT_KINDS
from tests import brute_force
from tests.brute_force import accepted, merged_rankings
from tests.support import (
    assert_query_result,
    expected,
)


def refused(data_dir):
    return [line for line in brute_force.delivered_lines(data_dir) if line["reason"]]


def ledger(data_dir):
    accepted_counts = Counter(
        line["delivery_id"] for line in accepted(data_dir, *INPUT_KINDS)
    )
    rejected_counts = Counter(line["delivery_id"] for line in refused(data_dir))
    return [
        {
            **row,
            "data_lines": (accepted_counts + rejected_counts)[row["delivery_id"]],
            "accepted_lines": accepted_counts[row["delivery_id"]],
            "refused_lines": rejected_counts[row["delivery_id"]],
        }
        for row in brute_force.read_rows("csv_deliveries", data_dir)
        if row["input_kind"] in INPUT_KINDS
    ]


def test_field_splitting_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    parsed_df = create_local_df(spark, zip(lines), "line string").selectExpr(
        "line", fields("line")
    )
    assert dict(parsed_df.collect()) == {
        line: brute_force.split_csv_line(line) for line in lines
    }


def test_load_game_files(spark, odd_dir):
    games = accepted(odd_dir, "regular", "tourney")
    expected_rows = [{**row, "phase": row["input_kind"]} for row in games]
    assert_query_result(loading.load_game_files, spark, odd_dir, expected_rows)


@pytest.mark.parametrize(
    "query, kind",
    [
        (loading.load_seed_files, "entries"),
        (loading.load_ranking_files, "rankings"),
        (loading.load_request_files, "requests"),
    ],
)
def test_load_seed_ranking_and_request_files(spark, odd_dir, query, kind):
    assert_query_result(query, spark, odd_dir, accepted(odd_dir, kind))


def test_rejected_lines(spark, odd_dir):
    assert len({line["reason"] for line in refused(odd_dir)}) == 5
    assert_query_result(loading.rejected_lines, spark, odd_dir, refused(odd_dir))


def test_stream_delivery_ledger(spark, odd_dir):
    assert_query_result(streams.stream_delivery_ledger, spark, odd_dir, ledger(odd_dir))


def test_merge_ranking_deliveries(spark, odd_dir):
    assert_query_result(
        loading.merge_ranking_deliveries, spark, odd_dir, merged_rankings(odd_dir)
    )
