"""Queries that run each streaming job by replaying a stored table in micro-batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators.history import union_phases
from hoopcast.runtime import new_scratch_folder
from hoopcast.settings import DEFAULTS
from hoopcast.sources.inputs import Inputs
from hoopcast.streaming.deliveries import DeliveryStream
from hoopcast.streaming.feeds import replay_table
from hoopcast.streaming.games import HeadToHeadStream, HistoryStream
from hoopcast.streaming.rankings import ConsensusStream
from hoopcast.streaming.scoring import ScoringStream, prepare_scoring
from hoopcast.streaming.updates import TeamFormStream, UpdateDelayStream


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming regular-season game to the labelled history exactly once."""
    inputs = Inputs(spark, data_dir)
    job = HistoryStream(
        spark, new_scratch_folder(spark, "history-stream"), inputs.seeds
    )
    return job.catch_up(replay_table(inputs, "regular_games"))


def stream_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each pair's head-to-head record as regular-season and tournament results arrive."""
    inputs = Inputs(spark, data_dir)
    games = union_phases(
        replay_table(inputs, "tourney_games"), replay_table(inputs, "regular_games")
    )
    return HeadToHeadStream(spark, new_scratch_folder(spark, "pair-stream")).catch_up(
        games
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each team's season record and form as games are corrected or deleted."""
    inputs = Inputs(spark, data_dir)
    job = TeamFormStream(spark, new_scratch_folder(spark, "form-stream"), inputs.games)
    return job.catch_up(replay_table(inputs, "game_updates"))


def stream_consensus_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update consensus ranks as rankings arrive and systems gain or lose full-field status."""
    job = ConsensusStream(spark, new_scratch_folder(spark, "consensus-stream"))
    return job.catch_up(replay_table(Inputs(spark, data_dir), "team_rankings"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests using stored features and a saved model with ``c`` = 1."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_folder(spark, "scoring-stream")
    prepare_scoring(inputs, folder, replace(DEFAULTS, c_grid=(1.0,)))
    return ScoringStream(spark, folder).catch_up(
        replay_table(inputs, "matchup_requests")
    )


def stream_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they are delivered and return the ledger that accounts for every line."""
    job = DeliveryStream(spark, new_scratch_folder(spark, "delivery-stream"))
    return job.catch_up(replay_table(Inputs(spark, data_dir), "csv_deliveries"))


def stream_update_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the update feed's daily volume, deletes and delays, to show when results stabilize."""
    job = UpdateDelayStream(spark, new_scratch_folder(spark, "delay-stream"))
    return job.catch_up(replay_table(Inputs(spark, data_dir), "game_updates"))
