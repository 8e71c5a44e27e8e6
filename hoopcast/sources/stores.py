"""Crash-safe Parquet tables that support appends and upserts.

Each write attempt goes to its own folder and becomes visible once Spark has committed it.
Folders are never modified or deleted. A table assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from hoopcast.llm.bloom import BloomFilter
from hoopcast.operators.skew import Lookup
from hoopcast.runtime import create_local_df
from hoopcast.sources.filesystem import (
    list_completed_subfolders,
    literal,
    list_names,
    get_total_size,
    write_folder,
)

CHANGES_PER_SNAPSHOT = 16
# Above this size, a Bloom filter limits the join with the changes to rows that may have changed.
SMALL_TABLE_BYTES = 4 * 1024 * 1024

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class AppendTable:
    """An append-only table made of named parts. Appends are idempotent by part name."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folders: dict[str, str] = {}

    def parts(self) -> list[str]:
        """Return the sorted names of the committed parts."""
        return self._finished("*")

    def append(self, df: DataFrame, part: str, partition_by: str | None = None) -> None:
        """Write ``df`` as the named part. Output from uncommitted attempts is never read."""
        if self._finished(literal(part)):
            # A replayed micro-batch must still be computed for its stream to commit its state.
            df.write.format("noop").mode("append").save()
            return
        attempt_id = uuid.uuid4().hex[:8]
        write_folder(
            df, f"{self.path}/part={part}.{attempt_id}", partitionBy=partition_by
        )

    def read(
        self, parts: Sequence[str] | None = None, with_part: bool = False
    ) -> DataFrame:
        """Read the given parts, or all committed ones. ``with_part`` adds a part name column."""
        return self._read(
            self._folders_of(self.parts() if parts is None else parts), with_part
        )

    def read_latest_partitions(self, parts: Sequence[str], column: str) -> DataFrame:
        """Read each partition of ``column`` from the last of the given parts that contains it."""
        latest_paths = {
            partition: f"{folder}/{partition}"
            for folder in self._folders_of(parts)
            for partition in list_names(self.spark, folder, f"{column}=*")
        }
        return self._read(list(latest_paths.values()))

    def _folders_of(self, parts: Sequence[str]) -> list[str]:
        if not self._folders.keys() >= set(parts):
            self._finished("*")
        return [self._folders[part] for part in parts]

    def _read(self, folders: Sequence[str], with_part: bool = False) -> DataFrame:
        schema = f"{self.schema}, part string"
        if folders:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*map(literal, folders))
        else:
            df = create_local_df(self.spark, [], schema)
        part_exprs = ["substring_index(part, '.', 1) AS part"] if with_part else []
        return df.selectExpr("* EXCEPT (part)", *part_exprs)

    def _finished(self, pattern: str) -> list[str]:
        """List the matching committed parts and cache their ``part=<name>.<attempt>`` folders."""
        part_folders = {
            folder.removeprefix("part=").partition(".")[0]: f"{self.path}/{folder}"
            for folder in list_completed_subfolders(
                self.spark, self.path, f"part={pattern}.*"
            )
        }
        self._folders.update(part_folders)
        return sorted(part_folders)


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the size of the change.

    Each version stores only its changed rows. Reads merge them with the latest snapshot, and
    periodic compaction into a new snapshot keeps that cheap. A key is deleted by writing a
    tombstone: a row that satisfies the SQL condition ``removed``.

    The table assigns its own version numbers, so batch jobs and streams can alternate as the
    writer. Passing a ``batch`` ID makes a write idempotent, so that it is safe to retry.

    ``partition_by`` names an integer key column. Snapshots are partitioned by it, and compaction
    rewrites only the changed partitions. ``sort_by`` names a second, low-cardinality integer key
    column. Files are sorted by it, so that looking up the previous rows of changed keys can skip
    the Parquet pages of all other values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        removed: str = "false",
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.keys = list(keys)
        self.removed = removed
        self.partition_by = partition_by
        self._layout = [column for column in (partition_by, sort_by) if column]
        self._log = AppendTable(spark, path, schema)
        self._columns = StructType.fromDDL(schema).names

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._log.parts())

    def version(self) -> int:
        """Return the latest version number."""
        return max(map(_parse_version, self._log.parts()), default=0)

    def last_batch(self) -> str | None:
        """Return the most recently committed batch ID, if any."""
        return next(
            filter(None, map(_parse_batch_id, reversed(self._log.parts()))), None
        )

    def create(self, df: DataFrame, batch: str = "") -> None:
        """Write ``df``, which must have unique keys, as version 0 unless the table exists."""
        if not self.exists():
            self._take_snapshot(df, 0, batch)

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Upsert ``df``, which must have unique keys, unless ``batch`` is already committed."""
        version = self._version_for(batch)
        self._log.append(df, _format_part_name(version, _CHANGES, batch))
        _, change_parts = self._current_parts(None)
        if len(change_parts) >= CHANGES_PER_SNAPSHOT:
            partition_cols = [self.partition_by] if self.partition_by else []
            affected_df = _filter_by_changed_values(
                self._entries(), self._log.read(change_parts), partition_cols
            )
            self._take_snapshot(affected_df, _parse_version(change_parts[-1]))

    def merge(self, df: DataFrame, precedence: Sequence[str], batch: str = "") -> None:
        """Upsert the top-ranked row per key in ``df`` if it outranks the existing row.

        ``precedence`` lists SQL expressions, compared in order with nulls lowest. Tombstones keep
        their rank, so a stale row cannot restore a deleted key. Columns missing from ``df`` are
        null. Spark keeps one row per key in each partition before the shuffle, so hot keys do not
        cause skew.
        """
        rank_expr = f"struct({', '.join(f'{expr} AS rank{i}' for i, expr in enumerate(precedence))})"
        order_by = ", ".join(f"{expr} DESC" for expr in precedence)
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by})"
        source_df = self._log.read([]).unionByName(df, allowMissingColumns=True)
        deduped_df = source_df.selectExpr(
            *self._columns, f"{row_number_expr} AS place"
        ).where("place = 1")
        existing_df = (
            self._entries(self._version_for(batch))
            .where(" OR ".join(f"{expr} IS NOT NULL" for expr in precedence))
            .selectExpr(*self.keys, f"{rank_expr} AS stored_rank")
        )
        updates_df = deduped_df.join(existing_df, self.keys, "left").where(
            f"coalesce({rank_expr} > stored_rank, true)"
        )
        self.upsert(updates_df.select(self._columns), batch)

    def read(self, before: str = "") -> DataFrame:
        """Read the current rows, or the rows prior to batch ``before`` if it is committed."""
        return self._standing(self._entries(self._version_for(before)))

    def changed_rows(self, since: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows as of version ``since`` and the current rows for keys written since."""
        change_parts = [
            p
            for p in self._log.parts()
            if _parse_version(p) > since and _is_change_part(p)
        ]
        changes_df = self._log.read(change_parts)
        previous_df = _filter_by_changed_values(
            self._entries(since + 1), changes_df, self._layout
        )
        keys = Lookup.of(changes_df.select(self.keys), *self.keys)
        if not keys.fits_broadcast and self._is_large():
            previous_df = self._filter_of(keys.table).admitted(previous_df)
        old_df = previous_df.join(keys.hinted(), self.keys, "left_semi")
        return self._standing(old_df), self._standing(self._latest(change_parts))

    def _standing(self, df: DataFrame) -> DataFrame:
        return df.where(f"NOT ({self.removed})").select(self._columns)

    def _take_snapshot(self, df: DataFrame, version: int, batch: str = "") -> None:
        sorted_df = df.sortWithinPartitions(*self._layout) if self._layout else df
        self._log.append(
            sorted_df, _format_part_name(version, _SNAPSHOT, batch), self.partition_by
        )

    def _entries(self, before: int | None = None) -> DataFrame:
        snapshot_parts, change_parts = self._current_parts(before)
        if self.partition_by:
            base_df = self._log.read_latest_partitions(
                snapshot_parts, self.partition_by
            )
        else:
            base_df = self._log.read(snapshot_parts[-1:])
        if not change_parts:
            return base_df
        if not snapshot_parts:
            return self._latest(change_parts)
        changed_keys_df = self._log.read(change_parts).select(*self.keys)
        current_df = self._latest(change_parts)
        if self._is_large():
            bloom_filter = self._filter_of(changed_keys_df)
            current_df = current_df.unionByName(bloom_filter.refused(base_df))
            base_df = bloom_filter.admitted(base_df)
        return current_df.unionByName(
            base_df.join(changed_keys_df, self.keys, "left_anti")
        )

    def _is_large(self) -> bool:
        return (
            get_total_size(self._log.spark, literal(self._log.path)) > SMALL_TABLE_BYTES
        )

    def _filter_of(self, keys: DataFrame) -> BloomFilter:
        """Build a Bloom filter of the keys, with integer min/max bounds for predicate pushdown."""
        integer_cols = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ]
        min_max_exprs = (f"array(min({name}), max({name}))" for name in integer_cols)
        n_keys, *ranges = keys.selectExpr("count(*)", *min_max_exprs).first()
        range_predicate = " AND ".join(
            f"{name} >= {low} AND {name} <= {high}"
            for name, (low, high) in zip(integer_cols, ranges)
            if low is not None
        )
        return BloomFilter.of(keys, self.keys, n_keys, range_predicate or "true")

    def _latest(self, change_parts: Sequence[str]) -> DataFrame:
        df = self._log.read(change_parts, with_part=True)
        if len(change_parts) > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY part DESC)"
            df = df.selectExpr("*", f"{row_number_expr} AS age").where("age = 1")
        return df.drop("part", "age")

    def _current_parts(self, before: int | None) -> tuple[list[str], list[str]]:
        """Among versions below ``before``, list all snapshots and the changes since the last."""
        snapshot_parts, change_parts = [], []
        for part in self._log.parts():
            if before is not None and _parse_version(part) >= before:
                break
            if _is_change_part(part):
                change_parts.append(part)
            else:
                snapshot_parts = [*snapshot_parts, part]
                change_parts = []
        return snapshot_parts, change_parts

    def _version_for(self, batch: str) -> int:
        """Return the version that committed ``batch``, or the next version if there is none."""
        parts = self._log.parts()
        batch_versions = [
            _parse_version(part)
            for part in parts
            if batch and _parse_batch_id(part) == batch
        ]
        return (
            batch_versions[0]
            if batch_versions
            else max(map(_parse_version, parts), default=0) + 1
        )


def _filter_by_changed_values(
    df: DataFrame, changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter each column to the values in ``changes_df``, using predicates that push down."""
    if columns:
        for column, values in zip(
            columns, changes_df.agg(*map(F.collect_set, columns)).first()
        ):
            df = df.where(F.col(column).isin(values))
    return df


def _format_part_name(version: int, part_type: str, batch: str = "") -> str:
    return "-".join(filter(None, [f"{version:012d}", part_type, batch]))


def _parse_version(part: str) -> int:
    return int(part.partition("-")[0])


def _is_change_part(part: str) -> bool:
    return part.split("-")[1] == _CHANGES


def _parse_batch_id(part: str) -> str:
    return "".join(part.split("-", 2)[2:])
