"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hoopcast.queries.catalog import Query, load_expected_sql
from hoopcast.schemas import TABLE_SCHEMAS
from hoopcast.sources import filesystem
from hoopcast.sources.filesystem import SUCCESS_MARKER
from hoopcast.sources.stores import AppendTable
from tests.columns import EXPECTED_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each input table of the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def expected(name: str, data_dir: str) -> pa.Table:
    """The named result as its SQL states it."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(load_expected_sql(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, wanted: pa.Table, within: float = 1e-9
) -> None:
    """The tables must have the same columns, types and rows in any order, doubles nearly so."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in wanted.schema
    ]
    assert actual.num_rows == wanted.num_rows
    actual, wanted = _sort_table(actual), _sort_table(wanted)
    for field in wanted.schema:
        ours = actual[field.name]
        theirs = wanted[field.name]
        if pa.types.is_floating(field.type):
            assert ours.is_null().equals(
                theirs.is_null()
            ), f"nulls differ in {field.name}"
            ours = ours.drop_null().to_numpy()
            theirs = theirs.drop_null().to_numpy()
            np.testing.assert_allclose(
                ours, theirs, within, within, False, err_msg=field.name
            )
        else:
            assert ours.equals(theirs), f"values differ in {field.name}"


def assert_schema(actual: DataFrame, columns: str) -> None:
    """The names, order and types must be those of a schema such as ``"season int, c double"``."""
    assert ", ".join(map(" ".join, actual.dtypes)) == columns


def assert_query_result(
    query: Query, spark: SparkSession, data_dir: str, wanted: list[dict] | pd.DataFrame
) -> None:
    """The query must return its stated ``COLUMNS``, with the wanted values."""
    assert_same_values(query(spark, data_dir), wanted, EXPECTED_SCHEMAS[query.__name__])


def assert_same_values(
    actual: DataFrame, wanted: list[dict] | pd.DataFrame, schema: str
) -> None:
    """Like ``assert_same_rows`` for rows worked out in Python. NaN or no entry stands for null."""
    assert_schema(actual, schema)
    actual = actual.toArrow()
    rows = wanted.to_dict("records") if isinstance(wanted, pd.DataFrame) else wanted
    columns = {
        field.name: pa.array(
            [row.get(field.name) for row in rows], field.type, from_pandas=True
        )
        for field in actual.schema
    }
    assert_same_rows(actual, pa.table(columns), within=1e-7)


class Stop(Exception):
    """Stands in for a job being killed."""


@contextmanager
def stopping_at(table: str, part: str = "") -> Iterator[None]:
    """Stop a job while it writes a matching part: its files are there, but not marked finished."""
    append = AppendTable.append

    def append_and_stop(
        self: AppendTable, rows: DataFrame, name: str, *options
    ) -> None:
        append(self, rows, name, *options)
        if self.path.endswith(f"/{table}") and part in name:
            (marker,) = Path(self.path).glob(f"part={name}.*/{SUCCESS_MARKER}")
            marker.unlink()
            raise Stop

    with mock.patch.object(AppendTable, "append", append_and_stop):
        yield


@contextmanager
def stopping_after(n_steps: int) -> Iterator[None]:
    """Let a job make so many writes and renames, and stop it at the next, as if it were killed."""
    steps = itertools.count()

    def guarded(action):
        def act(*arguments, **options):
            if next(steps) >= n_steps:
                raise Stop
            return action(*arguments, **options)

        return act

    with ExitStack() as patches:
        for action in (filesystem.write_folder, filesystem.write_text, filesystem.move):
            patches.enter_context(
                mock.patch.object(filesystem, action.__name__, guarded(action))
            )
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lose all shuffle output once during every job, as if the machine that held it had gone.

    Spark must then compute earlier stages again. The block fails if no task was hit.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    finished, struck = threading.Event(), set()

    def strike() -> None:
        while not finished.wait(0.02):
            if new_jobs := set(tracker.getActiveJobsIds()) - struck:
                struck.update(new_jobs)
                context.dagScheduler().workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        striking = pool.submit(strike)
        try:
            yield
        finally:
            finished.set()
        striking.result()
    stages = (stage for job in struck for stage in tracker.getJobInfo(job).stageIds)
    assert any(
        info and info.currentAttemptId for info in map(tracker.getStageInfo, stages)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    exact = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    # The shift keeps short decimals away from the edges between two rounded values.
    rounded = {
        name: pc.round(pc.add(table[name], np.pi), 5)
        for name in table.column_names
        if name not in exact
    }
    keys = pa.table({**exact, **rounded})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
