"""Consistent reads across multiple results while other jobs commit.

A commit replaces its results atomically, but a long-running job opens them one at a time. It could
aggregate the games from one import and then read the rankings from the next.

Spark lists a table's files when the table is opened, and file names are unique across runs. An open
table therefore never picks up newer data: at worst its files are gone and the job fails. So it is
sufficient to check the folder's commit log each time another result is opened.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopcast.sources.results import (
    CommitConflictError,
    list_commits,
    get_last_commit_number,
    read_result,
)


class Snapshot:
    """A consistent view of the results read by one job. Thread-safe and never blocks writers."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._last_seen: dict[str, int] = {}
        self._opened: set[tuple[str, str]] = set()
        self._overtaken: set[tuple[str, str]] = set()
        self._lock = threading.Lock()

    def read(self, folder: str, name: str) -> DataFrame:
        """Read the named Parquet result via ``open``."""
        return self.open(
            folder, name, partial(read_result, self.spark, f"{folder}/{name}")
        )

    def open(
        self, folder: str, name: str, read_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Load the named result with ``read_fn``, retrying if a commit may have raced with it.

        Raises:
            CommitConflictError: If one commit replaced both this result and one already opened.
        """
        folder = folder.rstrip("/")
        with self._lock:
            df = read_fn()
            while self._catch_up(folder):
                df = read_fn()
            if (folder, name) in self._overtaken:
                reason = "was replaced along with results that this job had opened: run it again"
                raise CommitConflictError(f"{folder}/{name} {reason}")
            self._opened.add((folder, name))
        return df

    def _catch_up(self, folder: str) -> bool:
        """Record conflicts from commits since the last check; return whether any commit is new."""
        last_seen = self._last_seen.get(folder, 0)
        latest = get_last_commit_number(self.spark, folder)
        if latest == last_seen:
            return False
        if any(opened_folder == folder for opened_folder, _ in self._opened):
            for commit in list_commits(self.spark, folder, after=last_seen):
                changed_results = {(folder, name) for name in commit.names}
                if changed_results & self._opened:
                    self._overtaken |= changed_results
        self._last_seen[folder] = latest
        return True
