"""Streaming job that detects timed-out invocations in function logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_extract, when

from opslake.functions.conditions import first_matching_case
from opslake.functions.times import add_seconds
from opslake.operators.logs import FUNCTION_GROUPS, filter_log_groups
from opslake.sinks.keyed import AggregateTable
from opslake.streaming.job import StreamJob

_LIFECYCLE_LINE_PATTERN = r"\A(?:START|END|REPORT) RequestId: ([^ \t]+)"


class InvocationTracker(StreamJob):
    """Tracks each request's earliest logged start and end times in ``invocations``.

    Both are aggregated with ``min``, which tolerates duplicate, out-of-order and late lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["function_name", "request_id"]
        aggregates = {"started_at": F.min, "ended_at": F.min}
        self.invocations = AggregateTable(
            spark, f"{folder}/invocations", keys, aggregates
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_start = col("message").startswith("START")
        events = filter_log_groups(stream, FUNCTION_GROUPS, "function_name").select(
            "function_name",
            regexp_extract("message", _LIFECYCLE_LINE_PATTERN, 1).alias("request_id"),
            when(is_start, col("logged_at")).alias("started_at"),
            when(~is_start, col("logged_at")).alias("ended_at"),
        )
        return events.filter(col("request_id") != "")

    def process(self, rows: DataFrame, batch: str) -> None:
        self.invocations.merge(rows, batch)

    def outcomes(self, now: datetime, timeout_seconds: int = 300) -> DataFrame:
        """Return each invocation with its ``outcome``: no_start, finished, timed_out or running."""
        deadline = add_seconds("started_at", timeout_seconds)
        cases = {
            "no_start": isnull("started_at"),
            "finished": col("ended_at") <= deadline,
            "timed_out": coalesce("ended_at", lit(now)) > deadline,
        }
        return self.invocations.read().withColumn(
            "outcome", first_matching_case(cases, "running")
        )
