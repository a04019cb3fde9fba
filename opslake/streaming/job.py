"""Shared streaming job infrastructure: output folder, checkpointing and named micro-batches.

On restart, Spark replays the last uncommitted batch under the same name. Tables skip batches they
have already committed and files are overwritten in full, so no data is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opslake.session import temporarily
from opslake.sinks.tables import Table

# A lookup table used by a job. A DataFrame's file listing is fixed when it is created, so a
# long-running job needs a callable that reloads the table.
TableSource = DataFrame | Callable[[], DataFrame]


def current(table: TableSource) -> DataFrame:
    """Resolve ``table`` to a DataFrame, reloading it if it is a callable."""
    return table if isinstance(table, DataFrame) else table()


class StreamJob:
    """Base class for streaming jobs that store their outputs and checkpoint under ``folder``."""

    output_mode = "append"
    # A query clones the session on start, so these settings apply only to this job.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. Filters and projections here are pushed down to the source."""
        return stream

    def process(self, rows: DataFrame, batch: str) -> None:
        """Write the outputs for one micro-batch of prepared rows. Must be idempotent."""
        raise NotImplementedError

    def start(
        self, stream: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start processing ``stream`` from the last checkpoint, triggering every ``interval``.

        Without an interval, the query stops after processing all currently available input.
        """

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.process(rows, f"{query_id}-{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with temporarily(self.spark, self.settings):
            return writer.start()

    def drain(self, stream: DataFrame) -> Self:
        """Process all new input since the last run, then return; for scheduled runs."""
        self.start(stream, interval=None).awaitTermination()
        return self

    def compact(self) -> None:
        """Compact each of the job's tables into one batch. Call only while the job is stopped."""
        for table in vars(self).values():
            if isinstance(table, Table):
                table.compact()
