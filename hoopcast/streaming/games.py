"""Streaming jobs that build the labelled game history and head-to-head records from results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.box_score import CORE_METRICS
from hoopcast.functions.expressions import to_columns
from hoopcast.operators.head_to_head import PAIR_KEY, explode_pair_orders, meetings
from hoopcast.operators.history import (
    GAME_TIME_EXPR,
    RESULT_EXPR,
    mirror_games,
    team_column_exprs,
    with_metrics,
)
from hoopcast.operators.seeds import (
    fill_default_seed,
    join_game_seeds,
    build_seed_lookup,
)
from hoopcast.runtime import materialize
from hoopcast.settings import DEFAULTS, Settings
from hoopcast.sources.stores import AppendTable, KeyedTable
from hoopcast.streaming.job import StreamJob, flag_new_keys


class HistoryStream(StreamJob):
    """Deduplicates games and appends two mirrored rows for each, with seeds, points and PIE.

    The input must contain games from a single phase. State holds one small row per game seen.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seeds: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self._seeds = build_seed_lookup(seeds)
        schema = (
            "season int, day_num int, team1_id bigint, team2_id bigint, result double, "
            "team1_seed int, team2_seed int, team1_pts bigint, team2_pts bigint, "
            "team1_pie double, team2_pie double"
        )
        self._history = AppendTable(spark, f"{folder}/game_history", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        key_cols = ["season", "day_num", "w_team_id", "l_team_id"]
        metric_cols = [f"{side}_{metric}" for side in "wl" for metric in CORE_METRICS]
        return flag_new_keys(
            with_metrics(stream_df, CORE_METRICS).select(*key_cols, *metric_cols),
            key_cols,
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        games_df = batch_df.where("is_new")
        if not self._seeds.fits_broadcast:
            # A salted join re-reads its input, and state should be updated only once per batch.
            games_df = materialize(games_df)
        seeded_df = fill_default_seed(
            join_game_seeds(games_df, self._seeds), self.settings.default_seed
        )
        mirrored_df = mirror_games(seeded_df).selectExpr(
            "season",
            "day_num",
            RESULT_EXPR,
            *team_column_exprs("team_id", "seed", *CORE_METRICS),
        )
        self._history.append(mirrored_df, batch_name)

    def read(self) -> DataFrame:
        return self._history.read()


class HeadToHeadStream(StreamJob):
    """Maintains each team pair's record and latest meeting, upserting only the changed pairs.

    Input games must have a ``phase`` column. The state and the table hold one row per pair.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        schema = "low_id bigint, high_id bigint, low_wins bigint, high_wins bigint, latest bigint"
        self._pairs = KeyedTable(spark, f"{folder}/head_to_head", schema, PAIR_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            meetings(stream_df.where(f"season >= {self.settings.first_season}"))
            .groupBy(*PAIR_KEY)
            .agg(
                *to_columns(
                    "sum(low_wins) AS low_wins",
                    "sum(high_wins) AS high_wins",
                    f"max({GAME_TIME_EXPR}) AS latest",
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self._pairs.upsert(batch_df, batch_name)

    def read(self) -> DataFrame:
        return explode_pair_orders(self._pairs.read()).selectExpr(
            "team1_id",
            "team2_id",
            "games",
            "wins",
            "result_mean",
            "int(shiftright(latest, 32)) AS last_season",
            f"int((latest & {2**32 - 1}) - {2**31}) AS last_day_num",
        )
