"""Shared base for streaming jobs: output folder, checkpoint and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopcast.functions.expressions import to_columns


class StreamJob(ABC):
    """A streaming job that updates the tables in its folder and resumes from a checkpoint.

    Spark replays a micro-batch if the query stopped before committing it. ``store`` therefore makes
    its writes idempotent by batch name, which combines the query ID and the batch ID. Each job
    class has its own checkpoint, so that streaming and batch jobs can share a folder. No job sets a
    watermark, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, ahead of the sink."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one transformed micro-batch. A query's batch names sort in processing order."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_numbered)
            .option(
                "checkpointLocation", f"{self.folder}/checkpoint/{type(self).__name__}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the main table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _store_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = UUID(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        self.store(batch_df, f"{query_id.hex}_{batch_id:010d}")


def flag_new_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each micro-batch by key and set ``is_new`` for keys in no earlier batch.

    This is ``dropDuplicates`` written as an aggregation for the ``update`` output mode, so partial
    aggregation merges duplicates before the shuffle instead of sending them all to one task. In a
    stream, ``current_timestamp()`` is the batch timestamp, which is stable across replays.
    """
    value_exprs = (
        f"first({name}) AS {name}" for name in stream_df.columns if name not in keys
    )
    return (
        stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*keys)
        .agg(*to_columns(*value_exprs, "min(batch_time) = max(batch_time) AS is_new"))
    )
