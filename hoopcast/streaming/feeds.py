"""Streaming sources that read the input tables with their declared schemas."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from hoopcast.runtime import new_scratch_folder
from hoopcast.schemas import DELIVERIES_TABLE, TABLE_SCHEMAS
from hoopcast.sources.inbox import Inbox
from hoopcast.sources.inputs import Inputs

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3
REPLAY_FILES = 12
MAX_FILE_ROWS = 5_000_000


def read_input_stream(
    inputs: Inputs, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files that arrive in the table's folder: Parquet, or CSV for deliveries."""
    folder = inputs.path_of(table)
    if not inputs.is_csv(table):
        return _read_file_stream(inputs.spark, folder, table, files_per_batch)
    if table != DELIVERIES_TABLE:
        raise ValueError(
            f"{table} streams from Parquet only; stream CSV files as {DELIVERIES_TABLE}"
        )
    reader = inputs.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return Inbox(inputs.spark, folder).filled_files(reader)


def replay_table(inputs: Inputs, table: str) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a job's tables.

    A Parquet table with enough files is streamed in place. Any other table is first copied to a
    scratch folder and split into enough files. Batches are capped at ``FILES_PER_BATCH`` files.
    """
    df = inputs.table(table)
    folder = inputs.path_of(table)
    n_files = len(df.inputFiles())
    if n_files < REPLAY_BATCHES or inputs.is_csv(table):
        folder = new_scratch_folder(inputs.spark, f"replay-{table}")
        rows_per_file = min(ceil(df.count() / REPLAY_FILES), MAX_FILE_ROWS)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        n_files = len(inputs.spark.read.schema(df.schema).parquet(folder).inputFiles())
    files_per_batch = min(ceil(n_files / REPLAY_BATCHES), FILES_PER_BATCH)
    return _read_file_stream(inputs.spark, folder, table, files_per_batch)


def _read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
