"""In-memory season arrays for iterative rating algorithms.

Seasons are independent, so games are shuffled once by season and each task runs all its iterations
in memory. Seasons too large for one task are rated by iterative Spark jobs instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.runtime import shuffle_partitions

# Maximum number of games a task holds in memory, at roughly 50 bytes each.
GAMES_PER_TASK = 16_000_000
# Batch size for each pass over the games, which keeps temporary arrays small.
GAMES_PER_SLICE = 65_536
# Minimum partition count: up to this many seasons get a task each, even with few shuffle partitions.
SEASON_TASKS = 32


@dataclass(frozen=True)
class Schedule:
    """A season's games as arrays: one value per game, with teams encoded as indices into ``teams``."""

    teams: np.ndarray
    winners: np.ndarray
    losers: np.ndarray
    values: np.ndarray

    def leads(self, ratings: np.ndarray, games: slice | np.ndarray) -> np.ndarray:
        """Return the winner's rating minus the loser's for the selected games."""
        return ratings[self.winners[games]] - ratings[self.losers[games]]

    def totals(
        self, value_fn: Callable[[slice], np.ndarray | float], for_loser: int
    ) -> np.ndarray:
        """Sum per-game values by team, multiplying the loser's value by ``for_loser``."""
        totals = np.zeros(len(self.teams))
        for batch in self._slices():
            batch_values = value_fn(batch)
            np.add.at(totals, self.winners[batch], batch_values)
            np.add.at(totals, self.losers[batch], for_loser * batch_values)
        return totals

    def _slices(self) -> Iterator[slice]:
        for start in range(0, len(self.values), GAMES_PER_SLICE):
            yield slice(start, start + GAMES_PER_SLICE)


def check_season_sizes(games: DataFrame, value_col: str) -> DataFrame:
    """Flag whether each ``season`` ``fits`` in a ``Schedule``: within the size limit and null-free."""
    has_null_sql = " OR ".join(
        f"{name} IS NULL" for name in ("season", "w_team_id", "l_team_id", value_col)
    )
    fits_sql = f"count(*) <= {GAMES_PER_TASK} AND NOT any({has_null_sql}) AS fits"
    return games.groupBy("season").agg(*to_columns(fits_sql))


def split_seasons_by_size(
    games: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split games into seasons that fit in one task and the rest (None if every season fits)."""
    distributed_seasons = sizes.where("NOT fits").selectExpr("season AS other_season")
    if distributed_seasons.isEmpty():
        return games, None
    join_args = F.broadcast(distributed_seasons), F.expr("season <=> other_season")
    return games.join(*join_args, "left_anti"), games.join(*join_args, "left_semi")


def compute_season_ratings(
    games: DataFrame,
    value_col: str,
    rating_fn: Callable[[Schedule], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Return the ``games`` count and the output of ``rating_fn`` per ``season`` and ``team_id``."""

    def rate_season(key, table):
        ids = pa.chunked_array(table["winner"].chunks + table["loser"].chunks)
        encoded_chunks = ids.dictionary_encode().chunks
        team_indices = np.concatenate(
            [chunk.indices.to_numpy() for chunk in encoded_chunks]
        )
        teams = encoded_chunks[-1].dictionary.to_numpy()
        schedule = Schedule(
            teams, *np.split(team_indices, 2), table["value"].to_numpy()
        )
        base_columns = {
            "season": pa.repeat(key[0], len(teams)),
            "team_id": teams,
            "games": schedule.totals(lambda _: 1.0, for_loser=1).astype(np.int64),
        }
        return pa.table(base_columns | rating_fn(schedule))

    columns = (
        "bigint(w_team_id) winner",
        "bigint(l_team_id) loser",
        f"double({value_col}) value",
    )
    season_type = games.schema["season"].dataType.simpleString()
    num_partitions = max(SEASON_TASKS, shuffle_partitions(games.sparkSession))
    return (
        games.selectExpr(
            "season", f"int(pmod(season, {num_partitions})) AS task", *columns
        )
        # Unlike hash partitioning, this avoids collisions within a short run of consecutive seasons.
        .repartitionById(num_partitions, F.col("task"))
        .groupBy("season", "task")
        .applyInArrow(
            rate_season, f"season {season_type}, team_id bigint, games bigint, {schema}"
        )
    )
