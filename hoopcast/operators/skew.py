"""Skew-resistant joins and row expansion for data in which one key holds many of the rows.

The placeholder team for external opponents, a ranking system that covers every league, or a heavily
duplicated row can each make up a third of a table. Partial aggregation handles this skew in
aggregates, but joins back to the rows need the salting helpers in this module.

A key is hot if its row count exceeds the average per task, and it gets one salt per task's worth of
rows. Both the number of hot keys and the number of extra copies that salting adds to a lookup are
therefore below the number of shuffle partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from hoopcast.functions.expressions import to_columns
from hoopcast.runtime import materialize, measured, shuffle_partitions, create_local_df

# Size limits for broadcasting a lookup table and for the hash map that a single task builds.
BROADCAST_BYTES = 32 * 1024 * 1024
HASH_MAP_BYTES = 32 * 1024 * 1024

# Lower bound on the target number of rows per salt.
MIN_SALT_ROWS = 250
# Sample fraction for detecting hot keys when no counts are available. Sampling only affects how
# rows are distributed across tasks, never the join result.
HOT_KEY_SAMPLE = 0.01
# Maximum number of leading columns hashed into the salt, so Spark can still prune the others.
MAX_SALT_COLUMNS = 6

REPEATS_PER_TASK = 10_000

ORIGIN_PARTITION_COLUMN = "origin_partition"

# Maps the hash of each hot key to its number of salts.
HotKeys = Mapping[int, int]


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one or a few rows per key and a size-based join hint."""

    table: DataFrame
    keys: tuple[str, ...]
    join_hint: str

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        """Materialise ``table`` and choose a join strategy based on its size."""
        row_bytes = " + ".join(
            _size_in_bytes_sql(field.name, field.dataType) for field in table.schema
        )
        materialized_df, stats = measured(table, bytes=f"coalesce(sum({row_bytes}), 0)")
        return cls(
            materialized_df, keys, _choose_join_hint(table.sparkSession, stats["bytes"])
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's measured size is small enough for a broadcast join."""
        return self.join_hint == "broadcast"

    def on(self, *keys: str, prefix: str = "") -> Lookup:
        """Return a copy with the join keys renamed by position and the other columns prefixed."""
        key_mapping = dict(zip(self.keys, keys, strict=True))
        column_names = [
            key_mapping.get(name, prefix + name) for name in self.table.columns
        ]
        return replace(self, table=self.table.toDF(*column_names), keys=keys)

    def where(self, condition: str) -> Lookup:
        """Return a copy filtered by the SQL condition."""
        return replace(self, table=self.table.where(condition))

    def hinted(self) -> DataFrame:
        """Return the table with its join hint, which overrides Spark's size estimate."""
        return self.table.hint(self.join_hint)


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join each lookup to ``rows``, broadcasting the small ones and salting the rest.

    Pass ``find_hot`` to derive the hot keys from existing counts; otherwise ``rows`` is sampled.
    Filter ``rows`` first, since Spark does not push filters down through a salted join.
    """
    shuffle_keys = [lookup.keys for lookup in lookups if not lookup.fits_broadcast]
    hot = (
        {}
        if not shuffle_keys
        else find_hot() if find_hot else estimate_hot_keys(rows, *shuffle_keys)
    )
    joined_df = with_origin_partition(rows) if hot else rows
    for lookup in lookups:
        keys_to_salt = {} if lookup.fits_broadcast else hot
        joined_df = _join_with_salt(
            joined_df, lookup.table, lookup.keys, how, keys_to_salt, lookup.join_hint
        )
    return joined_df.drop(ORIGIN_PARTITION_COLUMN) if hot else joined_df


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform ``rows.join(table, keys, how)``, salting hot keys to spread them across tasks.

    Only the ``table`` rows with hot keys are replicated. By default ``hot`` is estimated by sampling.
    """
    hot = estimate_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(table, list(keys), how)
    return _join_with_salt(with_origin_partition(rows), table, keys, how, hot).drop(
        ORIGIN_PARTITION_COLUMN
    )


@contextmanager
def repeated_joins(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition and cache ``rows`` once, and yield a function for salted inner joins to them.

    Each join then shuffles only the table passed to it, which suits iterative algorithms.
    """
    join_keys = [*keys, "salt"]
    salted_df = with_salt(with_origin_partition(rows), keys, hot).drop(
        ORIGIN_PARTITION_COLUMN
    )
    partitioned_df = salted_df.repartition(
        shuffle_partitions(rows.sparkSession), *join_keys
    )
    cached_df = partitioned_df.sortWithinPartitions(*join_keys).persist()

    def join(table: DataFrame) -> DataFrame:
        return cached_df.join(
            replicate_per_salt(table, keys, hot).hint("merge"), join_keys
        ).drop("salt")

    try:
        # Spark only knows the cache's partitioning once it has been materialised.
        cached_df.count()
        yield join
    finally:
        cached_df.unpersist()


def join_common_items(
    pairs: DataFrame, links: DataFrame, item: str, value: str
) -> DataFrame:
    """Return one row per team pair and ``item``, such as an opponent, that both teams link to.

    ``pairs`` has ``season``, ``team1_id`` and ``team2_id``. ``links`` has one row per ``season``,
    ``team_id`` and item; its ``value`` is returned as ``team1_<value>`` and ``team2_<value>``.

    Each pair is expanded over the links of the team that has fewer, and each candidate is then
    looked up for the other team. This avoids fanning out over a team that is linked to every item.
    """
    team_key = ["season", "team_id"]
    other_key = ["season", "other_id"]
    link_lookup = Lookup.of(links, *team_key, item)
    link_counts = Lookup.of(link_lookup.table.groupBy(*team_key).count(), *team_key)
    count_lookups = (
        link_counts.on("season", f"team{side}_id", prefix=f"team{side}_")
        for side in (1, 2)
    )
    oriented_pairs, stats = measured(
        join_lookups(pairs, *count_lookups, how="inner").selectExpr(
            *pairs.columns,
            "if(team1_count <= team2_count, team1_id, team2_id) AS team_id",
            "if(team1_count <= team2_count, team2_id, team1_id) AS other_id",
            "least(team1_count, team2_count) AS n_links",
        ),
        candidates="coalesce(sum(n_links), 0)",
    )
    candidates = _join_many_to_many(
        oriented_pairs, link_lookup.table, team_key, stats["candidates"]
    )
    other_links = link_lookup.on(*other_key, item, prefix="other_")
    # Each link is probed at most once per pair in which its team is the other team.
    probe_counts = oriented_pairs.groupBy(*other_key).count()
    hot = (
        {}
        if other_links.fits_broadcast
        else counted_hot_keys(probe_counts, other_key, stats["candidates"])
    )
    replicated_df = replicate_per_salt(other_links.table, other_key, hot).hint(
        other_links.join_hint
    )
    return (
        with_salt(candidates, other_key, hot)
        .join(replicated_df, [*other_links.keys, "salt"])
        .selectExpr(
            *pairs.columns,
            item,
            f"if(team_id = team1_id, {value}, other_{value}) AS team1_{value}",
            f"if(team_id = team1_id, other_{value}, {value}) AS team2_{value}",
        )
    )


def with_origin_partition(rows: DataFrame) -> DataFrame:
    """Add each row's source partition ID, so that duplicate rows can get different salts.

    Unlike a random number, the ID stays the same when a task is retried.
    """
    return rows.selectExpr("*", f"spark_partition_id() AS {ORIGIN_PARTITION_COLUMN}")


def estimate_hot_keys(rows: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Estimate the hot keys of one or more joins from a single sample of ``rows``."""
    key_hashes = F.array(*(_key_hash(rows, keys) for keys in key_sets))
    # PySpark ignores the seed keyword unless the fraction is also passed by keyword.
    sample_df = rows.sample(fraction=HOT_KEY_SAMPLE, seed=0)
    sampled_hashes = sample_df.select(F.explode(key_hashes).alias("key_hash"))
    counts, stats = measured(
        sampled_hashes.groupBy("key_hash").agg(
            *to_columns(f"count(*) / {HOT_KEY_SAMPLE}D AS count")
        ),
        rows=f"coalesce(sum(count), 0) / {len(key_sets)}",
    )
    return _salts(counts, stats["rows"])


def counted_hot_keys(
    counts: DataFrame,
    keys: Sequence[str],
    total: float | None = None,
    count: str = "count",
) -> HotKeys:
    """Find the hot keys among ``total`` rows from per-key counts, given by the SQL ``count``.

    ``total`` defaults to the sum of the counts, which requires a second scan of ``counts``.
    """
    hash_counts = counts.select(_key_hash(counts, keys), F.expr(count)).toDF(
        "key_hash", "count"
    )
    total = hash_counts.agg(F.sum("count")).first()[0] if total is None else total
    return _salts(hash_counts, total or 0)


def with_salt(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, output_col: str = "salt"
) -> DataFrame:
    """Add a deterministic salt column that assigns each row to one of its key's salts.

    The salt is a hash of the row's leading integer and string columns, plus its origin partition
    if present. Floating-point values and row order are excluded because they can differ on a task
    retry, and a changed salt would drop or duplicate rows.
    """
    if not hot:
        return rows.withColumn(output_col, F.lit(0))
    stable_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, IntegralType | StringType)
    ]
    hash_cols = dict.fromkeys(
        stable_cols[:MAX_SALT_COLUMNS]
        + [ORIGIN_PARTITION_COLUMN] * (ORIGIN_PARTITION_COLUMN in stable_cols)
    )
    salt = F.pmod(F.xxhash64(*hash_cols), F.col("n_salts")).cast("int")
    return with_salt_count(rows, keys, hot).select(
        *rows.columns, salt.alias(output_col)
    )


def replicate_per_salt(
    table: DataFrame, keys: Sequence[str], hot: HotKeys, output_col: str = "salt"
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    if not hot:
        return table.withColumn(output_col, F.lit(0))
    exploded_salts = F.expr("explode(sequence(0, n_salts - 1))").alias(output_col)
    return with_salt_count(table, keys, hot).select(*table.columns, exploded_salts)


def with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, output_col: str = "n_salts"
) -> DataFrame:
    """Add the number of salts for each row's key, which is 1 unless the key is hot."""
    hot_keys_df = create_local_df(
        rows.sparkSession, hot.items(), "hot_hash bigint, hot_salts int"
    )
    joined_df = rows.join(
        F.broadcast(hot_keys_df), _key_hash(rows, keys) == F.col("hot_hash"), "left"
    )
    return joined_df.selectExpr(
        *rows.columns, f"coalesce(hot_salts, 1) AS {output_col}"
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, splitting large counts across tasks."""
    columns = [name for name in rows.columns if name != count_col]
    return (
        rows.selectExpr(
            "*", f"explode(sequence(1L, {count_col}, {REPEATS_PER_TASK}L)) AS run_start"
        )
        .repartition(shuffle_partitions(rows.sparkSession), *columns, "run_start")
        .selectExpr(
            *columns,
            f"explode(sequence(run_start, least({count_col}, run_start + {REPEATS_PER_TASK - 1})))",
        )
        .select(*columns)
    )


def _join_many_to_many(
    pairs: DataFrame, links: DataFrame, keys: list[str], total: int
) -> DataFrame:
    """Run a many-to-many join with ``total`` output rows, salting each hot key's larger side."""
    key_counts = materialize(pairs.groupBy(*keys, "n_links").count())
    hot_in_pairs, hot_in_links = (
        counted_hot_keys(key_counts.where(condition), keys, total, "count * n_links")
        for condition in ("count >= n_links", "count < n_links")
    )
    salt_cols = []
    if hot_in_pairs:
        pairs = with_salt(pairs, keys, hot_in_pairs, "start_salt")
        links = replicate_per_salt(links, keys, hot_in_pairs, "start_salt")
        salt_cols.append("start_salt")
    if hot_in_links:
        links = with_salt(links, keys, hot_in_links, "link_salt")
        pairs = replicate_per_salt(pairs, keys, hot_in_links, "link_salt")
        salt_cols.append("link_salt")
    # An explicit partition count stops AQE from coalescing partitions that are small before fan-out.
    partitioned_df = pairs.repartition(
        shuffle_partitions(pairs.sparkSession), *keys, *salt_cols
    )
    return partitioned_df.join(links.hint("merge"), [*keys, *salt_cols]).drop(
        *salt_cols
    )


def _join_with_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys,
    hint: str = "",
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the replicated table rows")
    salt_cols = ["salt"] if hot else []
    if hot:
        rows = with_salt(rows, keys, hot)
        table = replicate_per_salt(table, keys, hot)
    return rows.join(
        table.hint(hint) if hint else table, [*keys, *salt_cols], how
    ).drop(*salt_cols)


def _salts(counts: DataFrame, total: float) -> HotKeys:
    rows_per_salt = max(total / shuffle_partitions(counts.sparkSession), MIN_SALT_ROWS)
    hot_counts = (
        counts.where(F.col("count") > rows_per_salt).collect()
        if total > rows_per_salt
        else []
    )
    return {
        key_hash: math.ceil(count / rows_per_salt) for key_hash, count in hot_counts
    }


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join key, casting integers to bigint so both sides match regardless of width."""
    integer_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    return F.xxhash64(
        *(F.col(key).cast("bigint") if key in integer_cols else key for key in keys)
    )


def _choose_join_hint(spark: SparkSession, table_bytes: int) -> str:
    """Choose the cheapest safe join. Only a sort-merge join can spill, but it sorts both sides."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and table_bytes <= BROADCAST_BYTES:
        return "broadcast"
    return (
        "shuffle_hash"
        if table_bytes <= HASH_MAP_BYTES * shuffle_partitions(spark)
        else "merge"
    )


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates the in-memory size of a value, including nested data."""
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(_size_in_bytes_sql(f"{value}.{f.name}", f.dataType) for f in kind),
            ]
        )
    if not isinstance(kind, ArrayType):
        return "8L"
    element_size = _size_in_bytes_sql("element", kind.elementType)
    if "element" not in element_size:
        return f"24L + ({element_size}) * coalesce(array_size({value}), 0)"
    return f"24L + coalesce(reduce({value}, 0L, (total, element) -> total + {element_size}), 0)"
