"""Head-to-head records between pairs of teams.

Each pair is stored once, keyed by its lower and higher team id, with a win count for each team.
This halves the shuffle volume. Pairs are expanded to both team orders only at the end.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from hoopcast.functions.expressions import double_literal, to_columns
from hoopcast.operators.cells import in_cells
from hoopcast.operators.history import SIDE_COLUMNS, mirror_games
from hoopcast.operators.skew import (
    MIN_SALT_ROWS,
    Lookup,
    join_lookups,
    join_common_items,
    repeat_rows,
)
from hoopcast.runtime import materialize
from hoopcast.schemas import GAME_KEY, TOURNEY
from hoopcast.settings import Settings

# Requests are compared in batches (cells), unless either team exceeds the opponent limit.
REQUESTS_PER_CELL = 2_000
MAX_CELL_OPPONENTS = 1_000

PAIR_KEY = ("low_id", "high_id")
_REQUEST_KEY = ["season", "team1_id", "team2_id"]
_MAX_SEASON = 2**31 - 1
_WIN_COUNT_COLUMNS = ("low_wins", "high_wins", "low_tourney_wins", "high_tourney_wins")


def pair_key_exprs(left_col: str, right_col: str) -> list[str]:
    """Return SQL expressions for the ``low_id`` and ``high_id`` of two id columns."""
    return [
        f"least({left_col}, {right_col}) AS low_id",
        f"greatest({left_col}, {right_col}) AS high_id",
    ]


def meetings(games: DataFrame) -> DataFrame:
    """Convert each game to win counts for its pair, which can be summed over any time range."""
    low_won = "w_team_id <= l_team_id"
    high_won = "w_team_id >= l_team_id"
    return games.selectExpr(
        "season",
        "day_num",
        *pair_key_exprs("w_team_id", "l_team_id"),
        f"bigint({low_won}) AS low_wins",
        f"bigint({high_won}) AS high_wins",
        f"bigint({low_won} AND phase = '{TOURNEY}') AS low_tourney_wins",
        f"bigint({high_won} AND phase = '{TOURNEY}') AS high_tourney_wins",
    )


def aggregate_meetings_by_season(wins: DataFrame, *extra_agg_exprs: str) -> DataFrame:
    """Sum the win counts from ``meetings`` per pair and season."""
    sum_exprs = (f"sum({name}) AS {name}" for name in _WIN_COUNT_COLUMNS)
    return wins.groupBy("season", *PAIR_KEY).agg(
        *to_columns(*sum_exprs, *extra_agg_exprs)
    )


def explode_pair_orders(pairs: DataFrame) -> DataFrame:
    """Explode each pair into both orders of ``team1_id``/``team2_id``, flagged by ``low_first``."""
    return pairs.selectExpr(
        "*",
        "explode(if(low_id = high_id, array(true), array(true, false))) AS low_first",
    ).selectExpr(
        "if(low_first, low_id, high_id) AS team1_id",
        "if(low_first, high_id, low_id) AS team2_id",
        "low_wins + high_wins AS games",
        "if(low_first, low_wins, high_wins) AS wins",
        "if(low_first, low_wins, high_wins) / (low_wins + high_wins) AS result_mean",
        "*",
    )


def compute_head_to_head_rates(games: DataFrame, last_season: int) -> DataFrame:
    """Compute each ordered pair's record over ``games``, and in ``last_season`` if it met then."""
    agg_cols = to_columns(
        "sum(low_wins) AS low_wins",
        "sum(high_wins) AS high_wins",
        f"sum(if(season = {last_season}, low_wins, 0)) AS low_last",
        f"sum(if(season = {last_season}, high_wins, 0)) AS high_last",
    )
    pairs = meetings(games).groupBy(*PAIR_KEY).agg(*agg_cols)
    last_rate = "try_divide(if(low_first, low_last, high_last), low_last + high_last)"
    return explode_pair_orders(pairs).selectExpr(
        "team1_id",
        "team2_id",
        "games",
        "wins",
        "result_mean",
        "low_last + high_last AS last_games",
        f"coalesce({last_rate}, result_mean) AS result_last",
    )


def pair_records(wins: DataFrame, matchups: DataFrame, settings: Settings) -> Lookup:
    """Build a lookup of each matchup's head-to-head record before its ``as_of`` season.

    The requested seasons are unioned with the pair's history as rows without wins, and a running
    sum gives the record. Each window holds one row per season, however often the pair met.

    ``low_last`` and ``high_last`` are the previous season's win rates. In ``as_written`` mode they
    indicate whether the team won at all, counting only tournament games if there were any.
    ``n_matchups`` counts the matchups that request the record. A pair that never met is included,
    with nulls, only if that count is high enough to skew the join.
    """
    requested = matchups.selectExpr("as_of AS season", *PAIR_KEY, "1 AS wanted")
    history = wins.where(f"season >= {settings.first_season}")
    season_totals = aggregate_meetings_by_season(
        history.unionByName(requested, allowMissingColumns=True),
        "count(wanted) AS n_matchups",
    )
    pair_window = "PARTITION BY low_id, high_id ORDER BY season"
    prior_seasons_window = (
        f"({pair_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    running_totals = season_totals.selectExpr(
        "season AS as_of",
        *PAIR_KEY,
        "n_matchups",
        f"sum(low_wins) OVER {prior_seasons_window} AS low_wins",
        f"sum(high_wins) OVER {prior_seasons_window} AS high_wins",
        f"lag(struct(season, {', '.join(_WIN_COUNT_COLUMNS)})) OVER ({pair_window}) AS last",
    )
    last_rate = _last_season_rate_sql(settings)
    have_met = "low_wins + high_wins > 0"
    records = running_totals.where(
        f"n_matchups > if({have_met}, 0, {MIN_SALT_ROWS})"
    ).selectExpr(
        "as_of",
        *PAIR_KEY,
        "n_matchups",
        f"if({have_met}, low_wins, NULL) AS low_wins",
        f"if({have_met}, high_wins, NULL) AS high_wins",
        f"if(last.season = as_of - 1, {last_rate.format('low')}, NULL) AS low_last",
        f"if(last.season = as_of - 1, {last_rate.format('high')}, NULL) AS high_last",
    )
    return Lookup.of(records, "as_of", *PAIR_KEY)


def compute_pair_record_changes(wins: DataFrame, settings: Settings) -> DataFrame:
    """Return the resulting ``pair_records`` as ``entries``, per pair and season in which it met.

    The first entry applies to the next season. Unless the pair also meets in that season, a second
    entry applies from the season after it onwards.
    """
    season_totals = aggregate_meetings_by_season(
        wins.where(f"season >= {settings.first_season}")
    )
    pair_window = "PARTITION BY low_id, high_id ORDER BY season"
    cumulative_window = (
        f"({pair_window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    running_totals = season_totals.selectExpr(
        "season",
        *PAIR_KEY,
        f"struct({', '.join(_WIN_COUNT_COLUMNS)}) AS last",
        f"sum(low_wins) OVER {cumulative_window} AS low_wins",
        f"sum(high_wins) OVER {cumulative_window} AS high_wins",
        f"lead(season, 1, {_MAX_SEASON}) OVER ({pair_window}) - bigint(season) AS seasons_served",
    )

    def entry_sql(season_offset: int, rate_template: str) -> str:
        rates = ", ".join(
            f"{rate_template.format(side)} AS {side}_last" for side in ("low", "high")
        )
        return f"struct(try_add(season, {season_offset}) AS as_of, low_wins, high_wins, {rates})"

    entries = f"array({entry_sql(1, _last_season_rate_sql(settings))}, {entry_sql(2, 'double(NULL)')})"
    return running_totals.selectExpr(
        *PAIR_KEY, f"slice({entries}, 1, int(least(seasons_served, 2))) entries"
    )


def _last_season_rate_sql(settings: Settings) -> str:
    """Return a SQL template for the win rate of side ``{0}``, from the counts in ``last``."""
    if not settings.as_written:
        return "try_divide(last.{0}_wins, last.low_wins + last.high_wins)"
    return """CASE
        WHEN last.low_tourney_wins + last.high_tourney_wins > 0 THEN sign(last.{0}_tourney_wins)
        WHEN last.low_wins + last.high_wins > 0 THEN sign(last.{0}_wins)
    END"""


def pair_rate_columns(low_first: str, settings: Settings) -> list[str]:
    """Return the ``pair_rate_exprs`` as aliased SQL expressions."""
    return [
        f"{expr} AS {name}"
        for name, expr in pair_rate_exprs(low_first, settings).items()
    ]


def pair_rate_exprs(low_first: str, settings: Settings) -> dict[str, str]:
    """Return SQL for ``result_last`` and ``result_mean`` on a row joined with ``pair_records``.

    Falls back to the all-time rate if the pair did not meet last season, and to the prior if it
    never met.
    """
    mean_rate = f"if({low_first}, low_wins, high_wins) / (low_wins + high_wins)"
    prior = double_literal(settings.unseen_pair_rate)
    return {
        "result_last": f"coalesce(if({low_first}, low_last, high_last), {mean_rate}, {prior})",
        "result_mean": f"coalesce({mean_rate}, {prior})",
    }


def request_as_of_sql(settings: Settings) -> str:
    """Return SQL for a request's as-of season: the prediction season in ``as_written`` mode."""
    return str(settings.predict_season) if settings.as_written else "season"


def join_head_to_head(
    matchups: DataFrame, games: DataFrame, settings: Settings
) -> DataFrame:
    """Add each matchup's number of earlier meetings, and team 1's win rates in them."""
    as_of_expr = f"{request_as_of_sql(settings)} AS as_of"
    keyed_matchups = matchups.selectExpr(
        "*", as_of_expr, *pair_key_exprs("team1_id", "team2_id")
    )
    result_last, result_mean = pair_rate_columns("team1_id = low_id", settings)
    return join_lookups(
        keyed_matchups, pair_records(meetings(games), keyed_matchups, settings)
    ).selectExpr(
        *matchups.columns,
        "coalesce(low_wins + high_wins, 0) AS games",
        result_mean,
        result_last,
    )


def join_previous_season_meetings(games: DataFrame) -> DataFrame:
    """Join each team's side of each game to every previous-season meeting of the same teams.

    Duplicates multiply in the result, but are carried as counts until the end, so a pair has no
    more rows in a season than it has playing days.
    """
    previous_season_window = (
        "PARTITION BY low_id, high_id ORDER BY bigint(season) "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    game_pairs = (
        games.groupBy(*GAME_KEY)
        .agg(*to_columns("count(*) AS copies"))
        .selectExpr("*", "struct(*) AS game", *pair_key_exprs("w_team_id", "l_team_id"))
        .selectExpr(
            "*", f"collect_list(game) OVER ({previous_season_window}) AS earlier"
        )
        .selectExpr(*GAME_KEY, "copies", "explode_outer(earlier) AS last")
        .selectExpr(
            *GAME_KEY,
            "last.phase AS last_phase",
            "last.day_num AS last_day_num",
            "copies * coalesce(last.copies, 1) AS copies",
            # A team listed against itself counts as both the winner and the loser.
            "explode(if(last.w_team_id = last.l_team_id, array(true, false), "
            "array(last.w_team_id = w_team_id))) AS same_winner",
        )
    )
    return mirror_games(repeat_rows(game_pairs, "copies")).selectExpr(
        *SIDE_COLUMNS,
        "last_phase",
        "last_day_num",
        "double(won = same_winner) AS last_result",
    )


def compute_common_opponent_rates(
    requests: DataFrame, games: DataFrame, settings: Settings
) -> DataFrame:
    """Compute both teams' mean win rates against common opponents for each distinct request."""
    distinct_requests = requests.select(*_REQUEST_KEY).distinct()
    teams = requests.selectExpr(
        "season AS as_of", "explode(array(team1_id, team2_id)) AS team_id"
    )
    history = games.where(
        f"season >= {settings.first_season} AND w_team_id != l_team_id"
    )
    # Pre-aggregate games to one row per pair and season before joining the requested seasons.
    records = explode_pair_orders(
        materialize(aggregate_meetings_by_season(meetings(history)))
    ).selectExpr(
        "team1_id AS team_id", "team2_id AS opponent_id", "season", "games", "wins"
    )
    rates = materialize(
        join_lookups(records, Lookup.of(teams.distinct(), "team_id"), how="inner")
        .where("season < as_of")
        .groupBy(*to_columns("as_of AS season"), "team_id", "opponent_id")
        .agg(*to_columns("sum(wins) / sum(games) AS rate"))
    )
    hot_teams = (
        rates.groupBy("season", "team_id")
        .count()
        .where(f"count > {MAX_CELL_OPPONENTS}")
    )
    hot_team_lookup = Lookup.of(hot_teams, "season", "team_id")
    side_lookups = (
        hot_team_lookup.on("season", f"{side}_id", prefix=f"{side}_")
        for side in ("team1", "team2")
    )
    distinct_requests = materialize(
        join_lookups(distinct_requests, *side_lookups).selectExpr(
            *_REQUEST_KEY, "team1_count IS NULL AND team2_count IS NULL AS fits_cell"
        )
    )
    comparisons = _compare_opponents_by_cell(
        distinct_requests.where("fits_cell").select(*_REQUEST_KEY), rates
    )
    hot_requests = distinct_requests.where("NOT fits_cell").select(*_REQUEST_KEY)
    if not hot_requests.isEmpty():
        by_request = join_common_items(
            hot_requests, rates, item="opponent_id", value="rate"
        ).groupBy(*_REQUEST_KEY)
        agg_cols = to_columns("count(*)", "avg(team1_rate)", "avg(team2_rate)")
        comparisons = comparisons.union(by_request.agg(*agg_cols))
    return (
        distinct_requests.select(*_REQUEST_KEY)
        .join(comparisons, _REQUEST_KEY, "left")
        .fillna(0, ["opponents"])
    )


def _compare_opponents_by_cell(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare opponents within each cell to avoid shuffling one row per request and opponent."""
    cells = in_cells(requests, _REQUEST_KEY, REQUESTS_PER_CELL)
    teams = cells.selectExpr(
        "cell", "season", "explode(array(team1_id, team2_id)) AS team_id"
    )
    opponent_rates = (
        teams.distinct()
        .join(rates, ["season", "team_id"])
        .selectExpr(
            "cell AS its_cell", "season AS its_season", "team_id", "opponent_id", "rate"
        )
    )
    cogrouped = cells.groupBy("cell", "season").cogroup(
        opponent_rates.groupBy("its_cell", "its_season")
    )
    key_schema = ", ".join(map(" ".join, requests.dtypes))
    schema = f"{key_schema}, opponents bigint, team1_rate double, team2_rate double"
    return cogrouped.applyInPandas(_compare_cell, schema)


def _compare_cell(requests: pd.DataFrame, met: pd.DataFrame) -> pd.DataFrame:
    rates = met[["team_id", "opponent_id", "rate"]]
    team1_rates, team2_rates = (
        rates.set_axis([f"{side}_id", "opponent_id", f"{side}_rate"], axis=1)
        for side in ("team1", "team2")
    )
    common_opponents = requests.merge(team1_rates, on="team1_id").merge(
        team2_rates, on=["team2_id", "opponent_id"]
    )
    return common_opponents.groupby(_REQUEST_KEY, as_index=False).agg(
        opponents=("opponent_id", "size"),
        team1_rate=("team1_rate", "mean"),
        team2_rate=("team2_rate", "mean"),
    )
