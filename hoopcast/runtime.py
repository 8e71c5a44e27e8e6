"""Spark session configuration, shared scratch storage and job execution helpers."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopcast.functions.expressions import to_columns

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8
LOOP_ROWS_PER_TASK = 20_000
# Estimated cost of opening a text file, as the number of bytes readable in the same time.
FILE_OPEN_COST_BYTES = 64 * 1024
# Approximate maximum in-memory size of a shuffle partition under ``with_bounded_task_size``.
TASK_BYTES = 128 * 1024 * 1024

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams never drop late rows, so state grows with the data. Use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Training rows are sent as packed matrices; small batches keep the JVM and Python both busy.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A single forecast compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide feature sets would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session.

    In local mode, shuffle partitions default to the number of cores unless explicitly configured.
    """
    builder = SparkSession.builder.appName("hoopcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and not spark.conf.get(PARTITIONS_SETTING, None):
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_loop_session(spark: SparkSession, rows: int) -> SparkSession:
    """Clone the session for many short iterative jobs that each shuffle about ``rows`` rows.

    The data size is known in advance, so the partition count is fixed and adaptive execution is
    disabled. Shuffle files are deleted when each job ends. Concurrent queries keep their own
    settings.
    """
    settings = {
        PARTITIONS_SETTING: str(
            min(rows // LOOP_ROWS_PER_TASK + 1, shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return clone_session(spark, settings)


def build_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings tuned for reading many small files.

    By default, Spark launches one listing task per path and one read task per 32 files.
    """
    num_listing_tasks = 4 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": str(FILE_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            num_listing_tasks
        ),
    }
    return clone_session(spark, settings)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same configuration, overriding only the given SQL settings."""
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``rows`` to another session so that its operations use that session's settings."""
    view_name = f"hoopcast_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_bounded_task_size(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a session whose shuffle partition count scales with the data size.

    Return ``rows`` unchanged if the data fits in a single task.
    """
    spark = rows.sparkSession
    num_tasks = rows.count() * _estimate_row_bytes(rows) // TASK_BYTES + 1
    if num_tasks == 1:
        return rows
    settings = {
        PARTITIONS_SETTING: str(max(num_tasks, spark.sparkContext.defaultParallelism)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return rebind_to_session(rows, clone_session(spark, settings))


def with_bounded_file_size(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a session that caps the records per output file at what fits in one task."""
    settings = {
        "spark.sql.files.maxRecordsPerFile": str(
            TASK_BYTES // _estimate_row_bytes(rows)
        )
    }
    return rebind_to_session(rows, clone_session(rows.sparkSession, settings))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables, accessible to all executors.

    This is the session's ``spark.checkpoint.dir``. It may be unset only in local mode, which
    falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hoopcast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named SQL aggregates in the same pass."""
    observed_df, observation = _with_observation(rows, aggregates)
    return materialize(observed_df), observation.get


class LoopState:
    """Persists iteration state by alternating between two scratch tables.

    A checkpoint is unsuitable because it inherits its plan's size estimate, which each self-join
    multiplies until planning takes longer than execution. A table's size is estimated from its
    files.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._paths = itertools.cycle(
            [new_scratch_folder(spark, label) for _ in range(2)]
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the older of the two tables with the new state and read it back."""
        path = next(self._paths)
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def measured(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Store ``rows`` and compute the named SQL aggregates in the same pass."""
        observed_df, observation = _with_observation(rows, aggregates)
        return self.store(observed_df), observation.get


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's effective number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(PARTITIONS_SETTING))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to one partition per core if it has fewer; otherwise skip the shuffle."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data (e.g. model weights) without running tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _with_observation(
    rows: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    columns = to_columns(*(f"{expr} AS {name}" for name, expr in aggregates.items()))
    return rows.observe(observation, *columns), observation


def _estimate_row_bytes(rows: DataFrame) -> int:
    return 32 + 8 * len(rows.columns)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
