"""Pairwise agreement between ranking systems, over the teams in a league that both rank.

Systems are only paired within a team. Each league season is partitioned into cells, each covering
a group of teams and two tiles (hash buckets) of systems. One task generates and aggregates a cell's
pairs, so individual rank pairs are never shuffled, and both large leagues and teams ranked by many
systems are spread across tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.rankings import get_final_ranks
from hoopcast.operators.skew import Lookup, join_lookups, counted_hot_keys
from hoopcast.runtime import materialize, shuffle_partitions

SYSTEMS_PER_TILE = 64
TEAMS_PER_CELL = 512

_LEAGUE_KEY = ("season", "league_id")
_CELL_KEY = (*_LEAGUE_KEY, "team_group", "low_tile", "high_tile")


def compute_system_overlap(
    rankings: DataFrame, teams: DataFrame, min_teams: int = 2
) -> DataFrame:
    """Compute final-rank agreement per season, league and pair of ranking systems.

    Only pairs that share at least ``min_teams`` teams are returned. ``system_a`` is the first of
    the two in code point order. ``correlation`` is the Pearson correlation of the published ranks,
    and is null if either system gives all shared teams the same rank.
    """
    team_leagues = teams.where("league_id IS NOT NULL").select("team_id", "league_id")
    ranks = materialize(
        join_lookups(
            get_final_ranks(rankings), Lookup.of(team_leagues, "team_id"), how="inner"
        )
    )
    stddev_product = "sqrt(var_pop(a.final_rank) * var_pop(b.final_rank))"
    return (
        _replicate_to_cells(ranks)
        .groupBy(*_CELL_KEY, "team_id")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(system_name, final_rank, tile))) AS ranks"
            )
        )
        .selectExpr("*", "posexplode(ranks) AS (place, a)")
        .selectExpr(
            *_CELL_KEY, "a", "explode(slice(ranks, place + 2, size(ranks))) AS b"
        )
        .where("low_tile = high_tile OR a.tile != b.tile")
        .groupBy(
            *_LEAGUE_KEY,
            *to_columns("a.system_name AS system_a", "b.system_name AS system_b"),
        )
        .agg(
            *to_columns(
                "count(*) AS shared_teams",
                "count_if(a.final_rank = b.final_rank) AS equal_ranks",
                "avg(abs(bigint(a.final_rank) - b.final_rank)) AS mean_rank_gap",
                f"try_divide(covar_pop(a.final_rank, b.final_rank), {stddev_product}) AS correlation",
            )
        )
        .where(f"shared_teams >= {min_teams}")
    )


def _replicate_to_cells(ranks: DataFrame) -> DataFrame:
    """Replicate each rank to every tile pair containing its tile, partitioned by ``_CELL_KEY``."""
    league_sizes = Lookup.of(
        ranks.groupBy(*_LEAGUE_KEY, "team_id")
        .agg(*to_columns("count(*) AS systems"))
        .groupBy(*_LEAGUE_KEY)
        .agg(
            *to_columns(
                "sum(systems) AS count",
                f"ceil(max(systems) / {SYSTEMS_PER_TILE}) AS n_tiles",
                f"ceil(count(*) / {TEAMS_PER_CELL}) AS n_groups",
            )
        ),
        *_LEAGUE_KEY,
    )
    return (
        join_lookups(
            ranks,
            league_sizes,
            how="inner",
            find_hot=partial(counted_hot_keys, league_sizes.table, _LEAGUE_KEY),
        )
        .selectExpr(
            *ranks.columns,
            "pmod(xxhash64(team_id), n_groups) AS team_group",
            "pmod(xxhash64(system_name), n_tiles) AS tile",
            "explode(sequence(0L, n_tiles - 1)) AS other",
        )
        .selectExpr(
            "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
        )
        # Fix the partition count: these partitions are small only until they explode into pairs.
        .repartition(shuffle_partitions(ranks.sparkSession), *_CELL_KEY)
    )
