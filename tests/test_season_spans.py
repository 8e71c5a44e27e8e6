"""Test requests that cover arbitrarily many seasons for a single team or pair."""

import pytest
from pyspark.sql import functions as F

from hoopcast.operators import features, head_to_head
from hoopcast.plans.training import FeaturePlan
from hoopcast.runtime import PARTITIONS_SETTING, session_settings
from hoopcast.settings import AS_WRITTEN, HORIZONS, Settings
from hoopcast.sources.inputs import Inputs
from tests import league
from tests.support import assert_same_rows


def make_inputs_with_requests(spark, data_dir, ids_df):
    return Inputs(spark, data_dir).replacing(
        {"matchup_requests": ids_df.toDF("matchup_id")}
    )


@pytest.mark.parametrize("settings", [AS_WRITTEN, Settings(horizons=tuple(HORIZONS))])
def test_collapsing_seasons_to_spans_preserves_features(
    spark, odd_dir, monkeypatch, settings
):
    pairs = f"array('1101_1105', '{league.ABSENTEE}_{league.NEWCOMER}', '{league.NEVER_PLAYS}_7')"
    ids_df = (
        spark.range(1998, 2025)
        .selectExpr("id", f"explode({pairs})")
        .selectExpr("id||'_'||col")
    )
    results = []
    for max_seasons in (0, 100):
        monkeypatch.setattr(features, "MAX_GATHERED_SEASONS", max_seasons)
        plan = FeaturePlan(make_inputs_with_requests(spark, odd_dir, ids_df), settings)
        assert plan.requests.far_flung == (max_seasons == 0)
        results.append(plan.features(plan.requests).toArrow())
    assert_same_rows(*results)


def test_million_seasons_for_one_pair_are_spread_across_partitions(
    spark, odd_dir, as_if_large, monkeypatch
):
    captured = []
    real_profiles = features._profiles
    real_pair_records = head_to_head.pair_records
    monkeypatch.setattr(
        features,
        "_profiles",
        lambda df, **kwargs: captured.append(df) or real_profiles(df, **kwargs),
    )
    monkeypatch.setattr(
        head_to_head,
        "pair_records",
        lambda *args: captured.append(args[1]) or real_pair_records(*args),
    )
    ids_df = spark.range(1_000_000).selectExpr("id || '_1101_1101'")
    plan = FeaturePlan(make_inputs_with_requests(spark, odd_dir, ids_df))
    with session_settings(spark, {PARTITIONS_SETTING: "40"}):
        tables = plan.tables(plan.requests)
    assert [df.count() < 30 for df in captured] == [True, True]

    # The team has a history from 2004 on, and first played itself in 2010.
    expectations = (
        (tables.profiles, "profile[0]", 2004),
        (tables.pairs, "low_wins", 2011),
    )
    for lookup, value_expr, first_season in expectations:
        count_exprs = F.count("*"), F.count(F.expr(value_expr))
        _, sizes, non_null_counts = zip(
            *lookup.table.groupBy(F.spark_partition_id()).agg(*count_exprs).collect()
        )
        assert (sum(sizes), sum(non_null_counts)) == (
            1_000_000,
            1_000_000 - first_season,
        )
        assert max(sizes) < 150_000
