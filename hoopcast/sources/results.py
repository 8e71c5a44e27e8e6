"""Atomic commits for results at fixed paths: a run replaces all of its results or none.

A plain overwrite deletes the old data first, and replacing results one at a time can leave a mix
from different runs. A run therefore commits in three steps:

1. Write all results to ``_staging``, which is never visible to readers. A failure here changes
   nothing.
2. Publish a commit record listing the pending renames to the output folder, using a single rename.
   This is the commit point.
3. Move the old results to ``_replaced`` (jobs never delete another job's output), and only then
   move the new results into place. Finally, archive the commit record.

If step 3 is interrupted, the next read or run in that folder applies the remaining renames. Until
then, external readers may find a result missing, but never a mix of old and new results. Spark's
readers skip names that start with an underscore. Renames must be atomic, as they are on HDFS and
local disks. A folder supports one writing job at a time and any number of concurrent readers.

The archived records form the folder's commit log. A rollback is a new commit that takes its results
from ``_replaced`` instead of ``_staging``.
"""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopcast.sources import filesystem

log = logging.getLogger(__name__)

T = TypeVar("T")

COMMIT_RECORD = "_commit.json"

# Prevents threads in the same job from applying a commit record concurrently.
_COMMIT_LOCK = threading.RLock()


class CommitConflictError(RuntimeError):
    """Raised when the requested operation conflicts with a commit."""


class Commit(NamedTuple):
    """The commit record of a run.

    Attributes:
        run: The run id, made of the folder's commit number, the start time and a random suffix.
        old: Names of the results removed or replaced by the commit.
        new: Names of the results added by the commit.
        undoes: For a rollback, the id of the run whose ``old`` results are restored.
        is_permanent: Whether the commit added an immutable folder.
    """

    run: str
    old: list[str]
    new: list[str]
    undoes: str = ""
    is_permanent: bool = False

    @property
    def number(self) -> int:
        """The 1-based sequence number in the folder's commit log."""
        return _parse_commit_number(self.run)

    @property
    def names(self) -> set[str]:
        """The names of all results changed by the commit."""
        return {*self.old, *self.new}


class OutputTransaction:
    """The staged, uncommitted results of a run. Supports writes from multiple threads.

    A result's name is its path relative to ``folder``, with one or two path segments.
    """

    def __init__(
        self, spark: SparkSession, folder: str, staging_dir: str, scratch_dir: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.written: set[str] = set()
        self.superseded: set[str] = set()
        self._staging = staging_dir
        self._scratch = scratch_dir

    def write(
        self, rows: DataFrame, name: str, file_format: str = "parquet", **options
    ) -> str:
        """Stage ``rows`` to overwrite the named folder and return its post-commit path."""
        filesystem.write_folder(rows, f"{self._staging}/{name}", file_format, **options)
        return self._replacing(name)

    def write_file(
        self, rows: DataFrame, name: str, file_format: str, **options
    ) -> str:
        """Like ``write``, for a single file. Rows are computed in parallel, written by one task."""
        temp_dir = f"{self._scratch}/{uuid.uuid4().hex}"
        single_partition_df = rows.repartition(1)
        filesystem.write_folder(
            single_partition_df, temp_dir, file_format, maxRecordsPerFile=0, **options
        )
        (part_file,) = filesystem.list_names(self.spark, temp_dir, "part-*")
        filesystem.move(
            self.spark, f"{temp_dir}/{part_file}", f"{self._staging}/{name}"
        )
        return self._replacing(name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read back a staged Parquet result. The DataFrame is only valid until the commit."""
        path = filesystem.literal(f"{self._staging}/{name}")
        return self.spark.read.load(path, "parquet", schema)

    def withdraw(self, *names: str) -> None:
        """Mark existing results for removal on commit, whether or not replacements are written."""
        self.superseded.update(names)

    def new_folder(self, name: str) -> OutputTransaction:
        """Return a nested transaction for a subfolder that is new and is published atomically."""
        self.written.add(name)
        staging_dir = f"{self._staging}/{name}"
        return OutputTransaction(
            self.spark, f"{self.folder}/{name}", staging_dir, self._scratch
        )

    def _replacing(self, name: str) -> str:
        self.written.add(name)
        self.superseded.add(name)
        return f"{self.folder}/{name}"


# A job's write target: a folder (committed on its own) or an enclosing job's open transaction.
Destination = str | OutputTransaction


@contextmanager
def committing(
    spark: SparkSession, destination: Destination
) -> Iterator[OutputTransaction]:
    """Yield an output transaction and commit it if the block exits without an error.

    An already open transaction is passed through, and is committed by the caller that opened it.
    """
    if isinstance(destination, OutputTransaction):
        yield destination
        return
    folder = destination.rstrip("/")
    recover_pending_commit(spark, folder)
    run = _generate_run_id(spark, folder)
    staging_dir = f"{folder}/_staging/{run}"
    txn = OutputTransaction(spark, folder, staging_dir, f"{staging_dir}/_parts")
    yield txn

    with _COMMIT_LOCK:
        old_names = _filter_existing(spark, folder, txn.written | txn.superseded)
        permanent_names = txn.written - txn.superseded
        if conflicts := permanent_names.intersection(old_names):
            raise FileExistsError(f"{folder}/{min(conflicts)} exists already")
        new_names = sorted(txn.written)
        _commit(
            spark,
            folder,
            Commit(run, old_names, new_names, is_permanent=bool(permanent_names)),
        )


def list_commits(spark: SparkSession, folder: str, after: int = 0) -> list[Commit]:
    """Return the folder's commits with a number greater than ``after``, oldest first."""
    run_ids = [
        run for run in _list_run_ids(spark, folder) if _parse_commit_number(run) > after
    ]
    recover_pending_commit(spark, folder)
    paths = (f"{folder}/_replaced/{run}/{COMMIT_RECORD}" for run in run_ids)
    return [
        _parse_commit_record(filesystem.read_bytes(spark, path), path) for path in paths
    ]


def get_last_commit_number(spark: SparkSession, folder: str) -> int:
    """Return the number of the last commit that completed or archived a result, or 0 if none."""
    return max(map(_parse_commit_number, _list_run_ids(spark, folder)), default=0)


def rollback_commit(spark: SparkSession, folder: str, number: int) -> bool:
    """Restore the results that a commit replaced. Return False if it was already rolled back.

    A rollback only renames paths, regardless of data size. It is itself a commit, so it is atomic
    and archives the results that it removes.

    Raises:
        FileNotFoundError: If the commit does not exist or its archived results have been deleted.
        CommitConflictError: If the commit is a release or a rollback, or a later commit that
            changed the same results is still in effect.
    """
    folder = folder.rstrip("/")
    with _COMMIT_LOCK:
        recover_pending_commit(spark, folder)
        history = list_commits(spark, folder, after=number - 1)
        if not history or history[0].number != number:
            raise FileNotFoundError(f"there is no commit {number} in {folder}")
        commit, *later_commits = history
        rolled_back_runs = {later.undoes for later in later_commits}
        if commit.run in rolled_back_runs:
            return False
        if commit.is_permanent or commit.undoes:
            raise CommitConflictError(
                f"commit {number} is a release or an undo, and those are final"
            )
        for later in reversed(later_commits):
            if (
                later.names & commit.names
                and not later.undoes
                and later.run not in rolled_back_runs
            ):
                raise CommitConflictError(
                    f"undo commit {later.number} first: it changed the same results"
                )
        archive_dir = f"{folder}/_replaced/{commit.run}"
        if missing_names := set(commit.old).difference(
            _filter_existing(spark, archive_dir, commit.old)
        ):
            raise FileNotFoundError(
                f"{archive_dir}/{min(missing_names)} has been removed"
            )
        current_names = _filter_existing(spark, folder, commit.names)
        _commit(
            spark,
            folder,
            Commit(
                _generate_run_id(spark, folder), current_names, commit.old, commit.run
            ),
        )
    return True


def recover_pending_commit(spark: SparkSession, folder: str) -> bool:
    """Complete any interrupted commit in ``folder`` and return whether there was one."""
    path = f"{folder}/{COMMIT_RECORD}"
    with _COMMIT_LOCK:
        record = _run_idempotent_step(
            partial(filesystem.read_bytes, spark, path),
            lambda: not filesystem.exists(spark, path),
        )
        if record is None:
            return False
        commit = _parse_commit_record(record, path)
        log.warning(
            "finishing the interrupted commit of run %s in %s", commit.run, folder
        )
        _apply_commit(spark, folder, commit)
    return True


def recover_pending_commits_for_path(spark: SparkSession, path: str) -> None:
    """Run ``recover_pending_commit`` in each parent that could be the output folder of ``path``."""
    for folder in filesystem.get_parent_folders(spark, path, levels=2):
        recover_pending_commit(spark, folder)


def has_result(spark: SparkSession, path: str) -> bool:
    """Return whether a committed result exists at ``path``."""
    recover_pending_commits_for_path(spark, path)
    return filesystem.exists(spark, path)


def read_result(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest committed Parquet result at ``path``."""
    if not has_result(spark, path):
        raise FileNotFoundError(f"no finished result lies at {path}")
    return spark.read.load(filesystem.literal(path), "parquet", schema)


def publish(
    rows: DataFrame,
    destination: Destination,
    name: str,
    file_format: str = "parquet",
    **options,
) -> str:
    """Write a single result and return its path."""
    with committing(rows.sparkSession, destination) as txn:
        return txn.write(rows, name, file_format, **options)


def _list_run_ids(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        filesystem.list_names(spark, f"{folder}/_replaced", "[0-9]*_*"),
        key=_parse_commit_number,
    )


def _generate_run_id(spark: SparkSession, folder: str) -> str:
    started_at = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{get_last_commit_number(spark, folder) + 1:06}_{started_at}-{uuid.uuid4().hex[:8]}"


def _parse_commit_number(run: str) -> int:
    return int(run.partition("_")[0])


def _filter_existing(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    return sorted(
        name for name in names if filesystem.exists(spark, f"{folder}/{name}")
    )


def _parse_commit_record(record: bytes, path: str) -> Commit:
    commit = Commit(**json.loads(record))
    if any(
        ".." in name.split("/") for name in (commit.run, commit.undoes, *commit.names)
    ):
        raise ValueError(f"{path} names a path outside its folder")
    return commit


def _commit(spark: SparkSession, folder: str, commit: Commit) -> None:
    staged_record_path = f"{folder}/_staging/{commit.run}/{COMMIT_RECORD}"
    filesystem.write_text(spark, staged_record_path, json.dumps(commit._asdict()))
    filesystem.move(spark, staged_record_path, f"{folder}/{COMMIT_RECORD}")
    _apply_commit(spark, folder, commit)


def _apply_commit(spark: SparkSession, folder: str, commit: Commit) -> None:
    """Apply a commit's pending renames. Completed ones are detected from the filesystem state."""
    source_subdir = (
        f"_replaced/{commit.undoes}" if commit.undoes else f"_staging/{commit.run}"
    )
    source_dir = f"{folder}/{source_subdir}"
    archive_dir = f"{folder}/_replaced/{commit.run}"

    def archive(name: str) -> None:
        # Check the record too: a rollback moves results out of the archive, but never the record.
        done_markers = (f"{archive_dir}/{name}", f"{archive_dir}/{COMMIT_RECORD}")
        move = partial(
            filesystem.move, spark, f"{folder}/{name}", f"{archive_dir}/{name}"
        )
        _run_idempotent_step(
            move,
            lambda: any(map(exists, done_markers)) or not exists(f"{folder}/{name}"),
        )

    def promote(name: str) -> None:
        move = partial(
            filesystem.move, spark, f"{source_dir}/{name}", f"{folder}/{name}"
        )
        _run_idempotent_step(move, lambda: not exists(f"{source_dir}/{name}"))

    exists = partial(filesystem.exists, spark)
    for name in commit.old:
        if name not in commit.new or exists(f"{source_dir}/{name}"):
            archive(name)
    for name in commit.new:
        promote(name)
    archive(COMMIT_RECORD)


def _run_idempotent_step(
    step: Callable[[], T], is_done: Callable[[], bool]
) -> T | None:
    """Run a step unless it is done, tolerating a race with a reader in another process."""
    try:
        return None if is_done() else step()
    except (OSError, Py4JJavaError):
        if not is_done():
            raise
        return None
