"""Queries that ingest delivered files and merge later corrections into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.identifiers import MATCHUP_PARTS, SEED
from hoopcast.plans.loading import DeliveryStore
from hoopcast.plans.merging import merge_delivered_rankings, merge_game_updates
from hoopcast.plans.refreshing import change_log, consolidate
from hoopcast.runtime import new_scratch_folder
from hoopcast.sources.csv_inputs import INPUT_KINDS
from hoopcast.sources.inputs import Inputs


def load_game_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all delivered box-score files, typed and tagged with their phase."""
    games = _load_deliveries(spark, data_dir, "regular", "tourney").accepted_games()
    return games.drop("delivered_at", "line_index")


def load_seed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all delivered tournament entry files and parse the seed number."""
    entries = _load_deliveries(spark, data_dir, "entries").accepted("entries")
    return entries.selectExpr(
        "delivery_id", "season", "team_id", "bracket_code", f"{SEED} AS seed"
    )


def load_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all delivered ranking files as typed columns."""
    rankings = _load_deliveries(spark, data_dir, "rankings").accepted("rankings")
    return rankings.drop("input_kind", "delivered_at", "line_index")


def load_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all delivered request files and parse the season and team IDs."""
    requests = _load_deliveries(spark, data_dir, "requests").accepted("requests")
    return requests.selectExpr("delivery_id", "matchup_id", *MATCHUP_PARTS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined line with its rejection reason, so senders can fix their files."""
    return _load_deliveries(spark, data_dir, *INPUT_KINDS).quarantine()


def merge_ranking_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered ranking lists into the stored rankings, replacing the preliminary lists."""
    return merge_delivered_rankings(
        Inputs(spark, data_dir), new_scratch_folder(spark, "rankings")
    )


def apply_game_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scorers' corrections, late-arriving games and deletes to the stored games."""
    return merge_game_updates(
        Inputs(spark, data_dir), new_scratch_folder(spark, "games")
    )


def consolidate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries and updates into games, entries and rankings, and return the change log."""
    folder = new_scratch_folder(spark, "consolidated")
    consolidate(Inputs(spark, data_dir), folder)
    return change_log(spark, folder)


def _load_deliveries(spark: SparkSession, data_dir: str, *kinds: str) -> DeliveryStore:
    store = DeliveryStore(spark, new_scratch_folder(spark, "deliveries"))
    store.load(Inputs(spark, data_dir).table("csv_deliveries"), kinds)
    return store
