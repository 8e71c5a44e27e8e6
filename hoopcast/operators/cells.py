"""Group matchups into cells to avoid duplicating team data for every matchup.

Matchups are sorted by team and split into cells of bounded size. Each cell receives one copy of a
team's data, regardless of how many of its matchups reference that team.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopcast.operators.skew import ORIGIN_PARTITION_COLUMN, with_origin_partition
from hoopcast.runtime import materialize


def in_cells(rows: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Sort and materialize the rows, with a ``cell`` id shared by up to ``size`` adjacent rows."""
    partitioned = (
        with_origin_partition(rows)
        .repartitionByRange(*order, ORIGIN_PARTITION_COLUMN)
        .drop(ORIGIN_PARTITION_COLUMN)
    )
    cell_expr = f"monotonically_increasing_id() DIV {size} AS cell"
    return materialize(
        partitioned.sortWithinPartitions(*order).selectExpr("*", cell_expr)
    )
