"""Test that sketch-based estimates stay within their error bounds."""

import math

import pytest

from hoopcast.operators.sketches import (
    PERCENTILES,
    estimate_history_coverage,
    estimate_system_coverage,
)
from hoopcast.queries import box_scores, games, rankings
from hoopcast.settings import DEFAULTS
from tests import brute_force
from tests.columns import EXPECTED_SCHEMAS
from tests.support import assert_schema, assert_query_result, connect_duckdb


def test_approx_percentiles_are_within_rank_error(spark, league_dir):
    values = brute_force.stated("metric_values", league_dir).dropna(subset="value")
    values_by_key = {
        key: sorted(group) for key, group in values.groupby(["season", "metric"]).value
    }
    result = box_scores.approx_metric_quantiles(spark, league_dir)
    assert_schema(result, EXPECTED_SCHEMAS["approx_metric_quantiles"])
    rows = result.collect()
    assert len(rows) == len(values_by_key)
    for season, metric, count, *estimates in rows:
        sorted_values = values_by_key[season, metric]
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates):
            min_rank = max(1, math.floor((percentile / 100 - 0.002) * count))
            max_rank = min(count, math.ceil((percentile / 100 + 0.002) * count) + 1)
            assert (
                sorted_values[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_values[max_rank - 1] + 1e-9
            )


def test_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    all_games = brute_force.stated("all_games", odd_dir)
    expected_history = []
    for season in range(2007, 2019):
        prior_games = all_games[all_games.season.between(2003, season - 1)]
        pairs = set(map(frozenset, zip(prior_games.w_team_id, prior_games.l_team_id)))
        counts = {"approx_teams": len(set().union(*pairs)), "approx_pairs": len(pairs)}
        expected_history.append(
            {"season": season, "game_rows": len(prior_games), **counts}
        )
    assert_query_result(games.approx_history_reach, spark, odd_dir, expected_history)

    expected_coverage = connect_duckdb(odd_dir).sql(
        """SELECT system_name, season, count(*) AS rank_rows, max(ordinal_rank) AS max_rank,
                  count(DISTINCT team_id) AS approx_teams
           FROM team_rankings WHERE system_name NOT NULL AND ordinal_rank NOT NULL GROUP BY ALL"""
    )
    assert_query_result(
        rankings.approx_system_coverage, spark, odd_dir, expected_coverage.df()
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(150_000).selectExpr(
        "int(2010 + id % 2) AS season",
        "id AS w_team_id",
        "id + 1 AS l_team_id",
        "id AS team_id",
        "'one' AS system_name",
        "1 AS ordinal_rank",
    )

    def collect_estimates(input_df):
        history = {
            row.season: row[2:]
            for row in estimate_history_coverage(input_df, DEFAULTS).collect()
        }
        return history, sorted(
            row.approx_teams for row in estimate_system_coverage(input_df).collect()
        )

    history, coverage = collect_estimates(df)
    assert history[2010] == (0, 0)
    assert history[2011] == pytest.approx((150_000, 75_000), rel=0.05)
    assert history[2018] == pytest.approx((150_001, 150_000), rel=0.05)
    assert coverage == pytest.approx([75_000, 75_000], rel=0.05)
    assert collect_estimates(df.union(df.where("team_id % 3 = 0")).repartition(5)) == (
        history,
        coverage,
    )
