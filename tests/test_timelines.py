"""Tests for the per-season feature timelines precomputed for the scoring stream."""

from dataclasses import replace

import pytest

from hoopcast.operators.head_to_head import PAIR_KEY, pair_records
from hoopcast.operators.timelines import FeatureTimelines
from hoopcast.plans.training import FeaturePlan
from hoopcast.settings import AS_WRITTEN, DEFAULTS
from hoopcast.sources.inputs import Inputs
from hoopcast.streaming.scoring import prepare_scoring
from tests.support import assert_same_rows


@pytest.mark.parametrize("settings", [DEFAULTS, AS_WRITTEN])
def test_pair_timeline_matches_pair_records_at_every_change_point(
    spark, odd_dir, settings
):
    totals = FeaturePlan(Inputs(spark, odd_dir), settings).totals()
    boundary_seasons = {2016: 2**31 - 2, 2017: 2**31 - 1}
    totals = replace(
        totals, wins=totals.wins.replace(boundary_seasons, subset="season")
    )
    entries = FeatureTimelines.of(totals, settings).pairs.selectExpr(
        *PAIR_KEY, "inline(timeline)"
    )
    records = pair_records(totals.wins, totals.pair_turns(), settings).table
    assert_same_rows(entries, records.select(entries.columns).toArrow())


def test_consensus_is_computed_once_for_model_and_timelines(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    overrides = {
        "team_rankings": inputs.rankings.mapInArrow(count_rows, inputs.rankings.schema)
    }
    prepare_scoring(
        inputs.replacing(overrides), str(tmp_path), replace(DEFAULTS, c_grid=(1.0,))
    )
    # Expect two scans: one to validate the ranking systems and one to compute the means.
    assert rows_read.value == 2 * inputs.rankings.count()
