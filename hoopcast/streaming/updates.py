"""Streaming jobs that derive team form and feed health metrics from game update messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.box_score import CORE_METRICS
from hoopcast.functions.expressions import to_columns
from hoopcast.operators.history import explode_team_games
from hoopcast.operators.skew import Lookup
from hoopcast.plans.merging import GameStore
from hoopcast.sources.stores import KeyedTable
from hoopcast.streaming.job import StreamJob, flag_new_keys

LATE_AFTER_SECONDS = 3600

_TEAM_KEYS = ["season", "team_id"]
_TOTALS_COLUMN_TYPES = {
    "games": "bigint",
    "wins": "bigint",
    "pts_sum": "bigint",
    "pts_count": "bigint",
    "pie_sum": "decimal(38, 15)",
    "pie_count": "bigint",
}


class TeamFormStream(StreamJob):
    """Maintains each team's season record and form as games are reported, corrected or voided.

    Each batch is merged into the games table. All changes since the last processed version,
    whichever job wrote them, are then applied to the team totals: a changed game's old values are
    retracted and its new ones added. Sums use integers and decimals to avoid floating-point drift.
    """

    def __init__(self, spark: SparkSession, folder: str, games: DataFrame) -> None:
        """Open the job's tables, initializing them from ``games`` if they do not exist yet."""
        super().__init__(spark, folder)
        schema = ", ".join(
            ["season int, team_id bigint", *map(" ".join, _TOTALS_COLUMN_TYPES.items())]
        )
        self._form = KeyedTable(
            spark,
            f"{folder}/team_form",
            schema,
            _TEAM_KEYS,
            "games = 0",
            partition_by="season",
        )
        self._games = GameStore(spark, folder)
        self._games.create(games)
        totals_df = _aggregate_team_totals(_compute_team_deltas(self._games.read(), 1))
        self._form.create(totals_df, batch=str(self._games.table.version()))
        self._follow_games()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self._games.merge(batch_df, batch_name)
        self._follow_games()

    def read(self) -> DataFrame:
        mean_exprs = (
            f"try_divide(double({m}_sum), {m}_count) AS {m}_mean" for m in CORE_METRICS
        )
        return self._form.read().selectExpr(*_TEAM_KEYS, "games", "wins", *mean_exprs)

    def _follow_games(self) -> None:
        processed_version = int(self._form.last_batch())
        latest_version = self._games.table.version()
        if processed_version == latest_version:
            return
        old_df, new_df = self._games.table.changed_rows(since=processed_version)
        deltas = Lookup.of(
            _aggregate_team_totals(
                _compute_team_deltas(old_df, -1).union(_compute_team_deltas(new_df, 1))
            ),
            *_TEAM_KEYS,
        )
        existing_df = self._form.read().join(deltas.hinted(), _TEAM_KEYS, "left_semi")
        self._form.upsert(
            _aggregate_team_totals(existing_df.unionByName(deltas.table)),
            batch=str(latest_version),
        )


class UpdateDelayStream(StreamJob):
    """Counts messages, voids and late arrivals per issue date, deduplicated by ``update_id``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "issue_date date, messages bigint, voids bigint, late_messages bigint, "
            "max_delay_seconds double"
        )
        self._days = KeyedTable(
            spark, f"{folder}/update_delays", schema, ["issue_date"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.selectExpr(
            "update_id",
            "is_void",
            "date(issued_at) AS issue_date",
            "double(CAST(received_at - issued_at AS decimal(20, 6))) AS delay",
        )
        return flag_new_keys(messages_df, ["update_id"])

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        new_messages_df = batch_df.where("is_new").selectExpr(
            "issue_date",
            "1L AS messages",
            "bigint(is_void) AS voids",
            f"bigint(delay > {LATE_AFTER_SECONDS}) AS late_messages",
            "delay AS max_delay_seconds",
            "is_new",
        )
        sum_exprs = (
            f"sum({name}) AS {name}" for name in ("messages", "voids", "late_messages")
        )
        daily_df = (
            new_messages_df.unionByName(
                self._days.read(before=batch_name), allowMissingColumns=True
            )
            .groupBy("issue_date")
            .agg(
                *to_columns(
                    *sum_exprs,
                    "max(max_delay_seconds) max_delay_seconds",
                    "any(is_new) changed",
                )
            )
        )
        self._days.upsert(daily_df.where("changed").drop("changed"), batch_name)

    def read(self) -> DataFrame:
        return self._days.read()


def _compute_team_deltas(games: DataFrame, sign: int) -> DataFrame:
    """Return each game's contribution to both teams' totals, negated when ``sign`` is -1."""
    return explode_team_games(games, CORE_METRICS).selectExpr(
        *_TEAM_KEYS,
        f"{sign} AS games",
        f"{sign} * int(result) AS wins",
        *(
            f"CAST({sign} * {m} AS {_TOTALS_COLUMN_TYPES[f'{m}_sum']}) AS {m}_sum"
            for m in CORE_METRICS
        ),
        *(f"if({m} IS NULL, 0, {sign}) AS {m}_count" for m in CORE_METRICS),
    )


def _aggregate_team_totals(df: DataFrame) -> DataFrame:
    sum_exprs = (
        f"CAST(sum({name}) AS {data_type}) AS {name}"
        for name, data_type in _TOTALS_COLUMN_TYPES.items()
    )
    return df.groupBy(*_TEAM_KEYS).agg(*to_columns(*sum_exprs))
