"""Exact ranking and order statistics, computed without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.skew import (
    ORIGIN_PARTITION_COLUMN,
    Lookup,
    join_lookups,
    with_origin_partition,
)
from hoopcast.runtime import materialize, shuffle_partitions

VALUES_PER_SLICE = 16_384


def with_sort_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally and add ``sort_id``, which increases monotonically in sort order.

    The ids are consecutive within a partition. Ties are broken by source partition, so even a
    heavily skewed value is spread across tasks.
    """
    return (
        with_origin_partition(df)
        .repartitionByRange(
            shuffle_partitions(df.sparkSession), *order_by, ORIGIN_PARTITION_COLUMN
        )
        .sortWithinPartitions(*order_by)
        .selectExpr(*df.columns, "monotonically_increasing_id() AS sort_id")
    )


def with_distributed_ntile(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Split the sorted rows into ``num_buckets`` equal buckets, numbered from 0 in ``output_col``.

    Like ``ntile``, but without moving all rows to one partition. Earlier buckets take the remainder
    rows. Only one row count per partition is collected, to find the id at which each bucket starts.
    """
    sorted_df = materialize(
        with_sort_id(df, order_by).selectExpr("*", "spark_partition_id() part")
    )
    partition_stats = sorted_df.groupBy("part").agg(
        *to_columns("min(sort_id) AS first_id", "count(*) AS size")
    )
    partitions = sorted(partition_stats.collect())
    offsets = [0, *accumulate(partition.size for partition in partitions)]
    bucket_size, remainder = divmod(offsets[-1], num_buckets)

    boundary_exprs = ["0"]
    for bucket in range(1, min(num_buckets, offsets[-1])):
        position = bucket * bucket_size + min(bucket, remainder)
        index = bisect_right(offsets, position) - 1
        boundary_exprs.append(
            f"int(sort_id >= {partitions[index].first_id + position - offsets[index]})"
        )
    return sorted_df.selectExpr(
        *df.columns, f"{' + '.join(boundary_exprs)} AS {output_col}"
    )


def compute_expanding_medians(
    df: DataFrame, keys: Sequence[str], seasons: range
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per key over the rows before each ``as_of`` season.

    Values are sorted once for all seasons and split into slices of bounded size. Per-slice counts
    identify the slices that contain the middle values, and only those are read again, so no task
    collects all of a key's values. A key and season with no non-null value produces no row.
    """
    non_null_df = df.where("value IS NOT NULL").select(*keys, "value", "season")
    slice_key = [*keys, "slice_id"]
    slices = materialize(
        with_sort_id(non_null_df, non_null_df.columns)
        .groupBy(*keys, *to_columns(f"sort_id DIV {VALUES_PER_SLICE} AS slice_id"))
        .agg(*to_columns("sort_array(collect_list(struct(value, season))) AS entries"))
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}, as_of"
    median_positions = (
        slices.selectExpr(*slice_key, "entries.season AS seasons")
        .selectExpr("*", f"explode(sequence({seasons[0]}, {seasons[-1]})) AS as_of")
        .selectExpr(
            *slice_key, "as_of", "size(filter(seasons, s -> s < as_of)) AS size"
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({partition_clause} ORDER BY slice_id) - size AS passed",
            f"sum(size) OVER ({partition_clause}) AS total",
        )
        .selectExpr(
            "*", "(total - 1) DIV 2 - passed AS lower", "total DIV 2 - passed AS upper"
        )
        .where("size > 0 AND upper >= 0 AND lower < size")
        .select(*slice_key, "as_of", "lower", "upper")
    )
    return (
        join_lookups(slices, Lookup.of(median_positions, *slice_key), how="inner")
        .selectExpr("*", "filter(entries, e -> e.season < as_of) AS earlier")
        .selectExpr(
            "*",
            "get(earlier, lower).value AS below",
            "get(earlier, upper).value AS above",
        )
        .groupBy(*keys, "as_of")
        .agg(*to_columns("(max(below) + max(above)) / 2 AS median"))
    )
