"""Test that streaming jobs keep exactly-once semantics when interrupted mid-batch."""

from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hoopcast.operators.history import union_phases
from hoopcast.operators.timelines import FeatureTimelines
from hoopcast.plans.training import FeaturePlan
from hoopcast.schemas import TABLE_SCHEMAS
from hoopcast.settings import AS_WRITTEN, DEFAULTS
from hoopcast.sources.inputs import Inputs
from hoopcast.streaming.deliveries import DeliveryStream
from hoopcast.streaming.feeds import read_input_stream, replay_table
from hoopcast.streaming.games import HeadToHeadStream, HistoryStream
from hoopcast.streaming.rankings import ConsensusStream
from hoopcast.streaming.scoring import ScoringStream, prepare_scoring
from hoopcast.streaming.updates import TeamFormStream, UpdateDelayStream
from tests import brute_force, league
from tests.support import Stop, assert_same_rows, expected, stopping_at


def write_input_file(data_dir, table, rows):
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        league.to_arrow_table(rows, TABLE_SCHEMAS[table]), table_dir / file_name
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Split each edge-case league table into two files so duplicates arrive in separate batches."""
    data_dir = tmp_path_factory.mktemp("arrivals")
    for table, rows in league.make_edge_case_league().items():
        write_input_file(data_dir, table, rows[1::2])
        write_input_file(data_dir, table, rows[::2])
    return Inputs(spark, str(data_dir))


def interrupt_and_resume(job_factory, stream_df):
    """Fail after the last batch is written but before it commits, then restart so Spark replays it."""
    job = job_factory()
    real_store = job.store

    def store_then_fail(batch_df, batch_name):
        real_store(batch_df, batch_name)
        if batch_name.endswith("01"):
            raise Stop

    with mock.patch.object(job, "store", store_then_fail):
        with pytest.raises(StreamingQueryException, match="Stop"):
            job.catch_up(stream_df)
    return job_factory().catch_up(stream_df)


def test_history_recovers_after_restart(spark, inputs, odd_dir, tmp_path):
    games = read_input_stream(inputs, "regular_games", 1)
    history = interrupt_and_resume(
        lambda: HistoryStream(spark, str(tmp_path), inputs.seeds), games
    )
    assert_same_rows(history, expected("stream_history", odd_dir))


def test_head_to_head_recovers_after_restart(spark, inputs, odd_dir, tmp_path):
    games = union_phases(
        read_input_stream(inputs, "tourney_games", 1),
        read_input_stream(inputs, "regular_games", 1),
    )
    pairs = interrupt_and_resume(lambda: HeadToHeadStream(spark, str(tmp_path)), games)
    assert_same_rows(pairs, expected("stream_head_to_head", odd_dir))


def test_update_delays_recovers_from_partially_written_batch(
    spark, inputs, odd_dir, tmp_path
):
    updates = read_input_stream(inputs, "game_updates", 1)
    with stopping_at("update_delays", "2-changes"), pytest.raises(
        StreamingQueryException
    ):
        UpdateDelayStream(spark, str(tmp_path)).catch_up(updates)
    daily_delays = UpdateDelayStream(spark, str(tmp_path)).catch_up(updates)
    assert_same_rows(daily_delays, expected("stream_update_delays", odd_dir))


def test_team_form_recovers_from_failure_between_table_writes(
    spark, inputs, odd_dir, tmp_path
):
    updates = read_input_stream(inputs, "game_updates", 1)
    with stopping_at("team_form", "2-changes"), pytest.raises(StreamingQueryException):
        TeamFormStream(spark, str(tmp_path), inputs.games).catch_up(updates)
    team_form = TeamFormStream(spark, str(tmp_path), inputs.games).catch_up(updates)
    assert_same_rows(team_form, expected("stream_team_form", odd_dir))


def test_precomputed_legacy_features_match_batch_job(spark, odd_dir):
    plan = FeaturePlan(Inputs(spark, odd_dir), AS_WRITTEN)
    timeline_features = FeatureTimelines.of(plan.totals(), AS_WRITTEN).features(
        plan.requests, AS_WRITTEN
    )
    assert_same_rows(
        timeline_features, plan.tables(plan.requests).join(plan.requests).toArrow()
    )


def test_consensus_recovers_after_restart(spark, inputs, odd_dir, tmp_path):
    rankings = read_input_stream(inputs, "team_rankings", 1)
    consensus = interrupt_and_resume(
        lambda: ConsensusStream(spark, str(tmp_path)), rankings
    )
    assert_same_rows(consensus, expected("stream_consensus_rank", odd_dir))


def test_deliveries_recover_after_restart(spark, inputs, odd_dir, tmp_path):
    deliveries = read_input_stream(inputs, "csv_deliveries", 1)
    delivery_log = interrupt_and_resume(
        lambda: DeliveryStream(spark, str(tmp_path)), deliveries
    ).collect()
    assert len({row.delivery_id for row in delivery_log}) == len(delivery_log)
    assert sum(row.data_lines for row in delivery_log) == len(
        brute_force.delivered_lines(odd_dir)
    )


def test_scoring_recovers_after_restart(spark, inputs, odd_dir, tmp_path):
    state_dir = str(tmp_path)
    prepare_scoring(inputs, state_dir, replace(DEFAULTS, c_grid=(1.0,)))
    requests = read_input_stream(inputs, "matchup_requests", 1)
    predictions = interrupt_and_resume(
        lambda: ScoringStream(spark, state_dir), requests
    ).collect()
    parsed = brute_force.stated("parsed_requests", odd_dir)
    assert sorted(row.matchup_id for row in predictions) == sorted(
        parsed.matchup_id[parsed.is_valid]
    )
    assert ScoringStream(spark, state_dir).invalid_requests().count() == sum(
        ~parsed.is_valid
    )


@pytest.mark.parametrize("bound, batches", [(1_000, 3), (3, 4)])
def test_replay_limits_files_per_batch(
    spark, odd_dir, tmp_path, monkeypatch, bound, batches
):
    monkeypatch.setattr("hoopcast.streaming.feeds.FILES_PER_BATCH", bound)
    job = UpdateDelayStream(spark, str(tmp_path))
    query = job.start(replay_table(Inputs(spark, odd_dir), "game_updates"))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == batches
    assert sum(batch_sizes) == len(brute_force.read_rows("game_updates", odd_dir))
