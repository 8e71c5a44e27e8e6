"""Ranking systems and the consensus of those that rank the full field.

System names are compared exactly, and a row without a name belongs to no system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns, in_seasons
from hoopcast.operators.skew import Lookup, join_lookups, join_common_items
from hoopcast.schemas import GAME_KEY, RANKING_KEY

# Orders a team's ranks in one system: a later day is more recent, and within a day the lower rank.
# One number instead of a struct keeps the aggregates hash-based.
_RECENCY_EXPR = "shiftleft(bigint(ranking_day_num), 32) + (2147483647L - ordinal_rank)"


def summarize_systems(rankings: DataFrame, field_size: int) -> DataFrame:
    """Each system's rows, seasons and highest rank, and whether that is exactly ``field_size``."""
    return (
        rankings.where("system_name IS NOT NULL")
        .groupBy("system_name")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "min(season) AS first_season",
                "max(season) AS last_season",
                "max(ordinal_rank) AS max_rank",
                f"max(ordinal_rank) <=> {field_size} AS is_full_field",
            )
        )
    )


def filter_full_field_systems(
    rankings: DataFrame, field_size: int, seasons: range | None = None
) -> DataFrame:
    """The rows of the systems whose highest rank is exactly ``field_size``.

    ``seasons`` narrows the rows returned; a system is always judged on all its seasons.
    """
    systems = (
        summarize_systems(rankings, field_size)
        .where("is_full_field")
        .select("system_name")
    )
    wanted = rankings if seasons is None else rankings.where(in_seasons(seasons))
    kept = join_lookups(wanted, Lookup.of(systems, "system_name"), how="left_semi")
    return kept.select(*rankings.columns)


def compute_consensus(
    rankings: DataFrame, field_size: int, seasons: range | None = None
) -> DataFrame:
    """Each team's mean rank per season over the full-field rows; more rows give more weight.

    The mean covers the whole season. For a regular-season game it therefore holds lists published
    after the game; ``join_pregame_ranks`` does not.
    """
    return (
        _filter_eligible_ranks(rankings, field_size, seasons)
        .groupBy("season", "team_id")
        .agg(
            *to_columns(
                "avg(ordinal_rank) AS ordinal_rank",
                "count(*) AS rank_rows",
                "count(DISTINCT system_name) AS systems",
            )
        )
    )


def get_consensus_ranks(
    rankings: DataFrame, field_size: int, seasons: range | None = None
) -> DataFrame:
    """Just the ``season``, ``team_id`` and ``ordinal_rank`` of the consensus."""
    return compute_consensus(rankings, field_size, seasons).select(
        "season", "team_id", "ordinal_rank"
    )


def join_pregame_ranks(
    games: DataFrame, rankings: DataFrame, field_size: int
) -> DataFrame:
    """Each game with both teams' consensus over the season's lists from before its day.

    A team's season is reduced to a running total per publication day, and each game picks the last
    one before it. Games therefore never meet single ranks.
    """
    so_far = "OVER (PARTITION BY season, team_id ORDER BY ranking_day_num)"
    timelines = Lookup.of(
        _filter_eligible_ranks(rankings, field_size)
        .groupBy("season", "team_id", "ranking_day_num")
        .agg(*to_columns("sum(ordinal_rank) AS day_total", "count(*) AS day_ranks"))
        .selectExpr(
            "*",
            f"sum(day_total) {so_far} AS total",
            f"sum(day_ranks) {so_far} AS ranks",
        )
        .groupBy("season", "team_id")
        .agg(
            *to_columns("collect_list(struct(ranking_day_num, total, ranks)) AS days")
        ),
        "season",
        "team_id",
    )
    sides = (
        timelines.on("season", f"{side}_team_id", prefix=f"{side}_") for side in "wl"
    )
    return (
        join_lookups(games.select(*GAME_KEY), *sides)
        .selectExpr(
            *GAME_KEY,
            *(f"{_latest_before_game_sql(f'{side}_days')} AS {side}" for side in "wl"),
        )
        .selectExpr(
            *GAME_KEY,
            *(f"{side}.total / {side}.ranks AS {side}_rank" for side in "wl"),
            *(f"coalesce({side}.ranks, 0) AS {side}_rank_rows" for side in "wl"),
        )
    )


def get_final_ranks(rankings: DataFrame) -> DataFrame:
    """Each system's ``final_rank`` of a team in a season: that of its last day, and the lowest."""
    return (
        rankings.where("system_name IS NOT NULL AND ordinal_rank IS NOT NULL")
        .groupBy("season", "team_id", "system_name")
        .agg(*to_columns(f"max_by(ordinal_rank, {_RECENCY_EXPR}) AS final_rank"))
    )


def compute_final_rank_spread(rankings: DataFrame, field_size: int) -> DataFrame:
    """The best, worst and median of the full-field systems' latest ranks of each team and season.

    The median is taken from counts per rank, so its memory is bounded by the size of the field.
    """
    return (
        get_final_ranks(filter_full_field_systems(rankings, field_size))
        .groupBy("season", "team_id")
        .agg(
            *to_columns(
                "count(*) AS systems",
                "min(final_rank) AS best_rank",
                "max(final_rank) AS worst_rank",
                "median(final_rank) AS median_rank",
            )
        )
    )


def compute_system_accuracy(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """How often each system's latest list before a game favoured its winner; a tie counts half.

    A team's ranks in one system are cut to one per day before they are gathered in a timeline.
    """
    winner_first = to_columns("w_team_id AS team1_id", "l_team_id AS team2_id")
    distinct = games.groupBy("season", "day_num", *winner_first).agg(
        *to_columns("count(*) AS copies")
    )
    players = games.selectExpr(
        "season", "explode(array(w_team_id, l_team_id)) AS team_id"
    )
    ranks = rankings.where("system_name IS NOT NULL AND ordinal_rank IS NOT NULL")
    timelines = (
        join_lookups(
            ranks, Lookup.of(players.distinct(), "season", "team_id"), how="left_semi"
        )
        .groupBy(*RANKING_KEY)
        .agg(*to_columns("min(ordinal_rank) AS ordinal_rank"))
        .groupBy("season", "team_id", "system_name")
        .agg(
            *to_columns("collect_list(struct(ranking_day_num, ordinal_rank)) AS lists")
        )
    )
    return (
        join_common_items(distinct, timelines, item="system_name", value="lists")
        .selectExpr(
            "*",
            f"{_latest_before_game_sql('team1_lists')}.ordinal_rank AS w_rank",
            f"{_latest_before_game_sql('team2_lists')}.ordinal_rank AS l_rank",
        )
        .groupBy("system_name")
        .agg(
            *to_columns(
                "sum(if(w_rank IS NOT NULL AND l_rank IS NOT NULL, copies, 0)) AS games",
                "sum(if(w_rank < l_rank, copies, 0)) AS correct",
                "sum(if(w_rank = l_rank, copies, 0)) AS tied",
            )
        )
        .where("games > 0")
        .selectExpr("*", "(correct + tied / 2) / games AS accuracy")
    )


def _latest_before_game_sql(entries: str) -> str:
    """SQL for the greatest of an array's entries that were published before the game's day."""
    return f"array_max(filter({entries}, each -> each.ranking_day_num < day_num))"


def _filter_eligible_ranks(
    rankings: DataFrame, field_size: int, seasons: range | None = None
) -> DataFrame:
    return filter_full_field_systems(rankings, field_size, seasons).where(
        "ordinal_rank IS NOT NULL"
    )
