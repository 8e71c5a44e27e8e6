"""Team form features: mean per-game metrics over lookback windows of earlier seasons or days.

Games are pre-aggregated to sums and counts per team and season. Only those totals are expanded to
the ``as_of`` seasons they apply to, so all seasons are computed in one pass over the games, and
every game has equal weight in a multi-season mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import (
    to_columns,
    in_seasons,
    explode_seasons_after,
    sum_and_count_exprs,
)
from hoopcast.operators.first_meetings import LEGACY_ORDER, compute_first_meeting_spans
from hoopcast.operators.history import explode_team_games
from hoopcast.operators.medians import compute_team_medians
from hoopcast.operators.skew import salted_join
from hoopcast.runtime import shuffle_partitions
from hoopcast.settings import HORIZONS, Settings

# A team is team 1 or team 2 of a matchup. In ``as_written`` mode, its form depends on that role.
ROLES = (1, 2)


def form_columns(settings: Settings) -> list[str]:
    """Return the form column names, such as ``pts_mean2``, in the model's feature order."""
    return [
        f"{name}_{horizon}"
        for horizon in settings.horizons
        for name in settings.metrics
    ]


def role_column(column: str, role: int, settings: Settings) -> str:
    """Return the name of a form column for a team in the given role."""
    return f"role{role}_{column}" if settings.as_written else column


def aggregate_form_totals(games: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate historical games to metric sums and counts per team and season.

    A row applies to the seasons after its own, through ``last_as_of`` if that is not null. In
    ``as_written`` mode, rows are also grouped by role, cover first meetings only, and store the
    first of those in legacy order as ``leading``.
    """
    metrics = settings.metrics
    history = games.where(f"season >= {settings.first_season}")
    total_exprs = ["count(*) AS games", *sum_and_count_exprs(metrics)]
    if not settings.as_written:
        by_team_season = explode_team_games(history, metrics).groupBy(
            "team_id", "season"
        )
        return by_team_season.agg(*to_columns("int(NULL) AS last_as_of", *total_exprs))

    first_game_expr = f"min(struct({', '.join([*LEGACY_ORDER, *metrics])})) AS leading"
    return (
        compute_first_meeting_spans(history, metrics)
        .selectExpr("*", f"explode(array{ROLES}) AS role")
        .selectExpr(
            "*",
            "if(role = 1, team1_id, team2_id) AS team_id",
            *(
                f"double(if(role = 1, team1_{name}, team2_{name})) AS {name}"
                for name in metrics
            ),
        )
        .groupBy("team_id", "role", "season", "last_as_of")
        .agg(*to_columns(*total_exprs, first_game_expr))
    )


def with_form(teams: DataFrame, settings: Settings) -> DataFrame:
    """Replace the ``totals`` array with the team's form at the start of season ``as_of``.

    ``totals`` holds the team's rows from ``aggregate_form_totals``. Input rows must be distinct.
    ``games`` and the form columns are null for a team without history.
    """
    group_cols = teams.drop("totals").columns
    totals_expr = (
        f"inline_outer(filter(totals, total -> {_in_form_window_sql('total.')}))"
    )
    return (
        teams.selectExpr(*group_cols, totals_expr)
        .groupBy(*group_cols)
        .agg(*to_columns(*_form_agg_exprs(settings)))
    )


def compute_form_by_season(games: DataFrame, settings: Settings) -> DataFrame:
    """Compute each team's form at the start of each feature ``season``, even if it does not play.

    In ``as_written`` mode, there is one row per ``team_role``.
    """
    form = (
        aggregate_form_totals(
            games.where(in_seasons(settings.history_seasons)), settings
        )
        # Repartition by team before the explode to avoid shuffling the totals once per season.
        .repartition(shuffle_partitions(games.sparkSession), "team_id")
        .selectExpr(
            "*", f"{explode_seasons_after('season', settings.feature_seasons)} AS as_of"
        )
        .where(_in_form_window_sql())
        .groupBy(*to_columns("as_of AS season"), "team_id")
        .agg(*to_columns(*_form_agg_exprs(settings)))
    )
    if not settings.as_written:
        return form
    columns = form_columns(settings)
    return form.selectExpr("*", f"explode(array{ROLES}) AS team_role").selectExpr(
        "season",
        "team_role",
        "team_id",
        *(
            f"if(team_role = 1, role1_{name}, role2_{name}) AS {name}"
            for name in columns
        ),
    )


def compute_median_form_by_season(games: DataFrame, settings: Settings) -> DataFrame:
    """Compute each team's exact metric medians over all history before each feature season."""
    team_games = explode_team_games(
        games.where(in_seasons(settings.history_seasons)), settings.metrics
    )
    return compute_team_medians(team_games, settings.metrics, settings.feature_seasons)


def compute_rolling_form(
    games: DataFrame, metrics: Sequence[str], days: int = 30
) -> DataFrame:
    """Return one row per team and game with its record and means over the preceding ``days``.

    The window runs over daily totals, so it holds one row per day however often a team plays.
    """
    day_key = ["season", "team_id", "day_num"]
    window = (
        "OVER (PARTITION BY season, team_id ORDER BY bigint(day_num) "
        f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    )

    def rolling_mean_sql(name: str) -> str:
        return f"try_divide(sum({name}_sum) {window}, sum({name}_count) {window})"

    team_games = explode_team_games(games, metrics)
    rolling_stats = (
        team_games.groupBy(*day_key)
        .agg(*to_columns(*sum_and_count_exprs(["result", *metrics])))
        .selectExpr(
            *day_key,
            f"coalesce(sum(result_count) {window}, 0) AS recent_games",
            f"{rolling_mean_sql('result')} AS recent_win_rate",
            *(f"{rolling_mean_sql(name)} AS recent_{name}" for name in metrics),
        )
    )
    base_df = team_games.drop(*metrics)
    return salted_join(base_df, rolling_stats, day_key).select(
        *base_df.columns, *rolling_stats.drop(*day_key).columns
    )


def _in_form_window_sql(prefix: str = "") -> str:
    """Return a SQL predicate for whether a totals row counts towards the form for ``as_of``."""
    return f"{prefix}season < as_of AND coalesce(as_of <= {prefix}last_as_of, true)"


def _form_agg_exprs(settings: Settings) -> list[str]:
    """Return SQL expressions that aggregate a team's totals into its form columns for a season."""
    agg_exprs = ["sum(games) AS games"]
    for horizon, name in product(settings.horizons, settings.metrics):
        column = f"{name}_{horizon}"
        lookback = HORIZONS[horizon]
        in_window = "true" if lookback is None else f"season >= as_of - {lookback}"
        if not settings.as_written:
            agg_exprs.append(f"{_mean_sql(name, in_window)} AS {column}")
            continue
        build_agg_sql = _mean_sql if lookback is None else _first_value_sql
        for role in ROLES:
            agg_expr = build_agg_sql(name, f"role = {role} AND {in_window}")
            agg_exprs.append(f"{agg_expr} AS {role_column(column, role, settings)}")
    return agg_exprs


def _mean_sql(name: str, condition: str) -> str:
    filter_clause = f"FILTER (WHERE {condition})"
    return f"try_divide(sum({name}_sum) {filter_clause}, sum({name}_count) {filter_clause})"


def _first_value_sql(name: str, condition: str) -> str:
    """Return SQL for the metric's value in the first game in legacy order, even if it is null."""
    return f"(min(leading) FILTER (WHERE {condition})).{name}"
