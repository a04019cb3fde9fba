"""Streaming job that matches upload events to upload grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from opslake.functions.times import add_seconds
from opslake.operators.calls import MAX_GRANT_SECONDS
from opslake.operators.grants import count_uploads
from opslake.operators.joins import Lookup
from opslake.sinks.keyed import AggregateTable
from opslake.sinks.tables import Table
from opslake.streaming.job import StreamJob


class GrantMatcher(StreamJob):
    """Maintains per-grant upload counts in ``grants`` from a ``union_grants_and_uploads`` stream.

    A stream-stream join would pair every grant with every upload of the same filename and drop late
    data. Instead, each batch recounts only its own filenames, over its time range extended by the
    maximum grant lifetime on both sides. A recount may undercount but never overcounts, and is
    exact for the grants affected by the batch, so the maximum count is the correct one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.grants = AggregateTable(
            spark,
            f"{folder}/grants",
            ["call_id", "filename", "expires_at"],
            {"uploads": F.max, "first_upload_at": F.min},
        )
        self._marks = Table(spark, f"{folder}/marks", time="at")

    def process(self, rows: DataFrame, batch: str) -> None:
        events = self._marks.append(rows.distinct(), batch)
        if self.grants.exists():
            events = self._around(events).distinct()
        self.grants.merge(count_uploads(events), batch, one_per_key=True)

    def _around(self, new_events: DataFrame) -> DataFrame:
        event_time = col("at")
        time_ranges = new_events.groupBy("filename").agg(
            add_seconds(F.min(event_time), -MAX_GRANT_SECONDS).alias("since"),
            add_seconds(F.max(event_time), MAX_GRANT_SECONDS).alias("until"),
        )
        affected = Lookup(
            time_ranges,
            since=F.min(unix_micros("since")),
            until=F.max(unix_micros("until")),
        )
        if affected.is_empty:
            return new_events
        stored = self._marks.read(affected.figures["since"], affected.figures["until"])
        joined = affected.onto(stored, ["filename"])
        return joined.filter(event_time.between(col("since"), col("until"))).select(
            *new_events.columns
        )
