"""Read the input tables of a data folder from Parquet or CSV."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopcast.operators.history import union_phases, with_phase
from hoopcast.operators.seeds import get_seed_numbers
from hoopcast.runtime import rebind_to_session, clone_session, create_local_df
from hoopcast.schemas import DELIVERIES_TABLE, REGULAR, TABLE_SCHEMAS
from hoopcast.sources import filesystem
from hoopcast.sources.csv_inputs import INPUT_KINDS, read_annotated_files, read_files
from hoopcast.sources.csv_records import UnreadableInputError
from hoopcast.sources.inbox import Inbox
from hoopcast.sources.results import (
    recover_pending_commit,
    recover_pending_commits_for_path,
)
from hoopcast.sources.snapshots import Snapshot

# Maximum Parquet bytes per task. These tables expand 15x or more in memory, so larger splits cause
# downstream aggregations and sorts to spill.
SPLIT_BYTES = 32 * 1024 * 1024

_INPUT_KIND_BY_TABLE = {kind.table: kind for kind in INPUT_KINDS.values()}


class Inputs:
    """Locates and reads input tables, always by column name and with an explicit schema.

    A table is stored at ``<folder>/<name>.parquet``. The five forecast inputs may be stored at
    ``<folder>/<name>.csv`` instead. Either can be a single file or a folder of files. Deliveries
    may also be the raw delivered files, under ``<folder>/csv_deliveries.csv/<input_kind>/``.

    ``paths`` overrides the location of individual tables, e.g. to read another job's output. A path
    that ends in ``.csv`` or contains such files is read as CSV.

    Jobs never run on a partial CSV table. Only lines with a malformed bracket code or matchup id
    are quarantined; any other bad line, or a missing header, raises ``UnreadableInputError``. Jobs
    never run on a partial import either: an interrupted commit is recovered first, and an import
    that commits between the reads of two of its tables raises ``CommitConflictError``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._paths = dict(paths or {})
        self._tables: dict[str, DataFrame] = {}
        self._rejected: list[DataFrame] = []
        self._snapshot = Snapshot(spark)
        if unknown_tables := set(self._paths) - set(TABLE_SCHEMAS):
            raise ValueError(
                f"no such input table: {', '.join(sorted(unknown_tables))}"
            )
        recover_pending_commit(spark, self.folder)
        for path in self._paths.values():
            recover_pending_commits_for_path(spark, str(path))

    def path_of(self, name: str) -> str:
        """Resolve the path of the named table."""
        if name in self._paths:
            path = str(self._paths[name]).rstrip("/")
            if filesystem.list_names(self.spark, path, "part=*"):
                raise UnreadableInputError(
                    f"{path} is a store, with outdated rows: use --stored"
                )
            return path
        formats = (
            ("parquet", "csv")
            if name in (*_INPUT_KIND_BY_TABLE, DELIVERIES_TABLE)
            else ("parquet",)
        )
        candidates = [f"{self.folder}/{name}.{extension}" for extension in formats]
        for path in candidates:
            if filesystem.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"table {name} is missing: expected {' or '.join(candidates)}"
        )

    def is_csv(self, name: str) -> bool:
        """Return whether the named table is read from CSV files."""
        path = self.path_of(name)
        return path.endswith(".csv") or bool(
            filesystem.list_names(self.spark, path, "*.csv")
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table from ``schemas.TABLE_SCHEMAS``, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = self._read(name, self.path_of(name))
        return self._tables[name]

    def whole_table(self, name: str, annotations: Sequence[str] = ()) -> DataFrame:
        """Read one of the five inputs without quarantining rows, including CSV annotations.

        ``annotations`` are the headers of free-text columns. Parquet tables have none.
        """
        if not self.is_csv(name):
            return self.table(name)
        kind = _INPUT_KIND_BY_TABLE[name]
        return read_annotated_files(self.spark, self.path_of(name), kind, annotations)

    def replacing(self, tables: Mapping[str, DataFrame]) -> Inputs:
        """Return a copy with the given tables overridden, dropping columns not in their schemas."""
        new_inputs = Inputs(self.spark, self.folder, self._paths)
        new_inputs._rejected = list(self._rejected)
        new_inputs._snapshot = self._snapshot
        new_inputs._tables = self._tables | {
            name: df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)
            for name, df in tables.items()
        }
        return new_inputs

    @cached_property
    def games(self) -> DataFrame:
        """The union of tournament and regular-season games, with a ``phase`` column."""
        return union_phases(self.table("tourney_games"), self.table("regular_games"))

    @property
    def regular_games(self) -> DataFrame:
        """The regular-season games, with a ``phase`` column."""
        return with_phase(self.table("regular_games"), REGULAR)

    @cached_property
    def seeds(self) -> DataFrame:
        """The ``seed`` of each seeded team, keyed by ``season`` and ``team_id``."""
        return get_seed_numbers(self.table("tourney_entries"))

    @property
    def rankings(self) -> DataFrame:
        """The published rankings."""
        return self.table("team_rankings")

    @property
    def requests(self) -> DataFrame:
        """The raw matchup requests to score."""
        return self.table("matchup_requests")

    def rejected_lines(self) -> DataFrame:
        """Return the lines rejected from the CSV tables read so far, with the rejection reason."""
        empty_df = create_local_df(
            self.spark, [], "table_name string, line_text string, reason string"
        )
        return reduce(DataFrame.unionByName, self._rejected, empty_df)

    def _read(self, name: str, path: str) -> DataFrame:
        if not self.is_csv(name):
            folder, result_name = posixpath.split(path)
            read_fn = partial(self._read_parquet, name, path)
            return self._snapshot.open(folder or ".", result_name, read_fn)
        if name == DELIVERIES_TABLE:
            return Inbox(self.spark, path).files()
        if name not in _INPUT_KIND_BY_TABLE:
            raise ValueError(f"table {name} can only be read from Parquet")
        df = read_files(self.spark, path, _INPUT_KIND_BY_TABLE[name])
        self._rejected.append(
            df.where("bad_code_line IS NOT NULL").selectExpr(
                f"'{name}' AS table_name",
                "bad_code_line AS line_text",
                "'bad_code' AS reason",
            )
        )
        return df.where("bad_code_line IS NULL").drop("bad_code_line")

    def _read_parquet(self, name: str, path: str) -> DataFrame:
        spark, schema = self.spark, TABLE_SCHEMAS[name]
        if (
            min(
                filesystem.get_split_size(spark), filesystem.get_total_size(spark, path)
            )
            <= SPLIT_BYTES
        ):
            return spark.read.schema(schema).parquet(path)
        scan_session = clone_session(
            spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
        )
        return rebind_to_session(scan_session.read.schema(schema).parquet(path), spark)
