"""Trigger configuration, checkpointing and lifecycle helpers for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridclim.schema import Table
from gridclim.sources.landing import stream_landed
from gridclim.sources.store import Store

BatchWriter = Callable[[DataFrame, Store], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default a query processes all available files and stops; the next run resumes from its
    checkpoint.

    Attributes:
        interval: keep running and poll for new files at this interval, such as '5 minutes'.
        files_per_batch: the maximum number of files per landing directory in each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table, folder: str) -> DataFrame:
        return stream_landed(spark, table, folder, self.files_per_batch)

    def start(
        self, name: str, stream: DataFrame, store_folder: str, writer: BatchWriter
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``writer``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def write_batch(batch: DataFrame, _batch_id: int) -> None:
            writer(batch, Store(batch.sparkSession, store_folder))

        return (
            stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{store_folder}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
