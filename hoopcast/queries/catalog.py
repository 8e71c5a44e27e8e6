"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from hoopcast.queries import (
    box_scores,
    features,
    forecasts,
    form,
    games,
    head_to_head,
    loading,
    rankings,
    ratings,
    streams,
    tournaments,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    forecasts,
    features,
    games,
    loading,
    tournaments,
    rankings,
    box_scores,
    head_to_head,
    form,
    ratings,
    streams,
)
_SQL_FOLDER = resources.files("hoopcast.queries") / "sql"
_USES_PREFIX = "-- uses:"


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for the given name."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Build the named query's DuckDB reference statement, over views named after the input tables.

    Each SQL file lists its dependencies on a line starting with ``-- uses:``; they become CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
