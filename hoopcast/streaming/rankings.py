"""Streaming job that incrementally updates the consensus rank as rankings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.runtime import materialize
from hoopcast.settings import DEFAULTS, Settings
from hoopcast.sources.stores import AppendTable, KeyedTable
from hoopcast.streaming.job import StreamJob

_TEAM_KEYS = ["season", "team_id"]
_RANK_TOTALS_SCHEMA = "season int, team_id bigint, rank_sum bigint, rank_rows bigint"


class ConsensusStream(StreamJob):
    """Maintains each team's mean rank over the systems that currently rank the full field.

    A system is eligible while its maximum rank equals the field size, so one new rank can include
    or exclude the whole system. Partial aggregates per team and season are therefore stored for
    every system. Each batch adds its aggregates for eligible systems to the consensus. A system's
    earlier aggregates are re-read, to be added or retracted, only when its eligibility changes.
    All sums are integers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self._tallies = AppendTable(
            spark,
            f"{folder}/rank_tallies",
            f"system_name string, {_RANK_TOTALS_SCHEMA}, max_rank int",
        )
        self._systems = KeyedTable(
            spark,
            f"{folder}/systems",
            "system_name string, highest int",
            ["system_name"],
        )
        self._consensus = KeyedTable(
            spark,
            f"{folder}/consensus",
            _RANK_TOTALS_SCHEMA,
            _TEAM_KEYS,
            removed="rank_rows = 0",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("system_name IS NOT NULL AND ordinal_rank IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        agg_exprs = (
            "sum(ordinal_rank) rank_sum",
            "count(*) rank_rows",
            "max(ordinal_rank) max_rank",
        )
        self._tallies.append(
            batch_df.groupBy("system_name", *_TEAM_KEYS).agg(*to_columns(*agg_exprs)),
            batch_name,
        )
        batch_totals_df = self._tallies.read([batch_name])

        eligibility = self._standings(batch_totals_df, batch_name)
        deltas_df = join_lookups(batch_totals_df, eligibility).withColumnRenamed(
            "counts", "factor"
        )
        previous_parts = [part for part in self._tallies.parts() if part != batch_name]
        if previous_parts and not eligibility.table.where("turn != 0").isEmpty():
            previous_df = self._tallies.read(previous_parts)
            adjustments_df = join_lookups(
                previous_df, eligibility.where("turn != 0"), how="inner"
            )
            adjustments_df = adjustments_df.withColumnRenamed("turn", "factor")
            deltas_df = deltas_df.unionByName(adjustments_df, allowMissingColumns=True)

        deltas_df = materialize(
            _aggregate_rank_totals(deltas_df.where("factor != 0"), "factor")
        )
        existing_df = self._consensus.read(before=batch_name).join(
            deltas_df, _TEAM_KEYS, "left_semi"
        )
        self._consensus.upsert(
            _aggregate_rank_totals(deltas_df.unionByName(existing_df)), batch_name
        )
        self._systems.upsert(
            eligibility.table.select("system_name", "highest"), batch_name
        )

    def read(self) -> DataFrame:
        mean_expr = "rank_sum / rank_rows AS ordinal_rank"
        return self._consensus.read().selectExpr(*_TEAM_KEYS, mean_expr, "rank_rows")

    def _standings(self, batch_totals_df: DataFrame, batch_name: str) -> Lookup:
        """Return each batch system's eligibility (``counts``) and its change (``turn``, -1/0/1)."""
        known_systems_df = self._systems.read(before=batch_name)
        max_rank_expr = "greatest(max_rank, highest)"
        is_eligible = f"int({max_rank_expr} <=> {self.settings.field_size})"
        was_eligible = f"int(highest <=> {self.settings.field_size})"
        eligibility_df = (
            batch_totals_df.groupBy("system_name")
            .agg(*to_columns("max(max_rank) AS max_rank"))
            .join(known_systems_df, "system_name", "left")
            .selectExpr(
                "system_name",
                f"{is_eligible} AS counts",
                f"{is_eligible} - {was_eligible} AS turn",
                f"{max_rank_expr} AS highest",
            )
        )
        return Lookup.of(eligibility_df, "system_name")


def _aggregate_rank_totals(df: DataFrame, factor: str = "1") -> DataFrame:
    sum_exprs = (
        f"sum({factor} * {name}) AS {name}" for name in ("rank_sum", "rank_rows")
    )
    return df.groupBy(*_TEAM_KEYS).agg(*to_columns(*sum_exprs))
