"""SQL expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expression strings to columns for ``agg`` and ``groupBy``."""
    return [_cached_expr(expr) for expr in exprs]


def double_literal(value: float | None) -> str:
    """Return a SQL double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def string_literal(text: str) -> str:
    """Return the text as a quoted and escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_seasons(seasons: range) -> str:
    """Return a SQL predicate for rows whose ``season`` is in the given contiguous range."""
    return f"season BETWEEN {seasons.start} AND {seasons.stop - 1}"


def explode_seasons_after(season: str, seasons: range) -> str:
    """Return SQL that generates one row for each of ``seasons`` after ``season``.

    ``season`` must be earlier than the last season in the range.
    """
    return f"explode(sequence(greatest({season} + 1, {seasons[0]}), {seasons[-1]}, 1))"


def sum_and_count_exprs(columns: Iterable[str]) -> list[str]:
    """Return ``<column>_sum`` and ``<column>_count`` aggregates, for computing pooled means."""
    return [
        f"{agg}({name}) AS {name}_{agg}" for name in columns for agg in ("sum", "count")
    ]


def unpivot_by_name(label: str, names: Iterable[str], **columns: str) -> str:
    """Return SQL that unpivots a wide row into one row per name.

    The name is stored in the ``label`` column and substituted for ``{0}`` in each other column's
    SQL template: ``unpivot_by_name("metric", ["pts", "pie"], value="{0}_mean")``.
    """
    structs = []
    for name in names:
        values = ", ".join(
            f"{template.format(name)} AS {column}"
            for column, template in columns.items()
        )
        structs.append(f"struct('{name}' AS {label}, {values})")
    return f"inline(array({', '.join(structs)}))"


@lru_cache(maxsize=2_048)
def _cached_expr(text: str) -> Column:
    """Cache ``F.expr``: building a column takes several JVM calls, and loops reuse expressions."""
    return F.expr(text)
