"""Streaming ingestion of delivered input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.plans.loading import DeliveryStore
from hoopcast.sources.inbox import Inbox
from hoopcast.streaming.job import StreamJob


class DeliveryStream(StreamJob):
    """Loads each micro-batch into a ``DeliveryStore``, whose ledger makes replays idempotent.

    Spark's file source skips empty files. Pass the source ``inbox`` to record them in the ledger
    when the job is created and with every micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inbox: Inbox | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.deliveries = DeliveryStore(spark, folder)
        self._inbox = inbox
        if inbox:
            self.deliveries.load(inbox.empty_files())

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.deliveries.load(
            self._inbox.empty_files().union(batch_df) if self._inbox else batch_df
        )

    def read(self) -> DataFrame:
        return self.deliveries.ledger()
