"""Point-in-time computations that run once per span of seasons with identical history.

The history of a team or pair going into a season changes only around the seasons in which it
played, was ranked or was seeded. These are its change points, and a span runs from one change point
to the next. Requests may name any season, but a key never has more spans than change points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.skew import Lookup, join_lookups, counted_hot_keys
from hoopcast.runtime import materialize


def explode_following_seasons(
    df: DataFrame, keys: Sequence[str], min_offset: int, max_offset: int
) -> DataFrame:
    """Explode each row into its keys and ``as_of`` seasons ``min_offset`` to ``max_offset`` later."""
    exploded = df.selectExpr(
        *keys, "season", f"explode(sequence({min_offset}, {max_offset})) AS step"
    )
    return exploded.selectExpr(*keys, "try_add(season, step) AS as_of").where(
        "as_of IS NOT NULL"
    )


def compute_per_span(
    requests: DataFrame,
    season_cols: Sequence[str],
    change_points: DataFrame,
    compute_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Evaluate ``compute_fn`` at the start of each span and join the results to ``requests``.

    ``change_points`` holds the key columns and one ``as_of`` row per change point. Each request's
    ``season_cols`` are rounded down to its key's latest change point. ``compute_fn`` receives only
    the deduplicated rows, so it can safely collect them by key. Both joins with ``requests`` are
    broadcast or salted, so a hot key's rows are never shuffled into a single task.
    """
    keys = change_points.drop("as_of").columns
    start_cols = [f"{season}_start" for season in season_cols]
    change_point_lookup = Lookup.of(
        change_points.groupBy(*keys).agg(*to_columns("collect_set(as_of) AS turns")),
        *keys,
    )
    with_span_starts = materialize(
        _join_lookup_with_exact_counts(
            materialize(requests), change_point_lookup
        ).selectExpr(
            *requests.columns,
            *(f"{_span_start_sql(season)} AS {season}_start" for season in season_cols),
        )
    )
    spans = (
        with_span_starts.select(*start_cols, *keys).distinct().toDF(*season_cols, *keys)
    )
    span_lookup = Lookup.of(compute_fn(spans), *season_cols, *keys).on(
        *start_cols, *keys
    )
    return _join_lookup_with_exact_counts(with_span_starts, span_lookup).drop(
        *start_cols
    )


def _span_start_sql(season_col: str) -> str:
    """Build SQL for the latest change point at or before the season, else a season before them all."""
    latest = f"array_max(filter(turns, turn -> turn <= {season_col}))"
    return f"coalesce({latest}, try_subtract(array_min(turns), 1), 0)"


def _join_lookup_with_exact_counts(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Apply ``join_lookups`` to a materialized DataFrame, whose hot keys are cheap to count exactly."""
    key_counts = df.groupBy(*lookup.keys).count()
    return join_lookups(
        df, lookup, find_hot=partial(counted_hot_keys, key_counts, lookup.keys)
    )
