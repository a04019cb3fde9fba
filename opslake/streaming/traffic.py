"""Streaming jobs that consume ``request_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.times import period_start, add_seconds
from opslake.functions.web import status_in_class
from opslake.operators.joins import Lookup
from opslake.operators.keys import build_replay_filter
from opslake.operators.limits import REQUEST_ORDER
from opslake.operators.shaping import route
from opslake.operators.throttle import KEY, TokenBucket, throttle
from opslake.operators.traffic import filter_access_rows
from opslake.sinks.keyed import AggregateTable, UpsertTable
from opslake.sinks.tables import DeduplicatedTable, Table
from opslake.streaming.job import StreamJob


class TrafficMetrics(StreamJob):
    """Aggregates per-minute ``metrics`` for each site and routes late rows to ``late_requests``.

    Lateness is the delay between a request's ``requested_at`` and ``received_at``. A watermark
    would depend on previously read rows, making the result sensitive to batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_seconds: int = 600):
        super().__init__(spark, folder)
        self.max_delay_seconds = max_delay_seconds
        aggregations = {
            "requests": F.sum,
            "server_errors": F.sum,
            "response_bytes": F.sum,
            "max_latency_ms": F.max,
        }
        self.metrics = AggregateTable(
            spark, f"{folder}/metrics", ["site", "period_start"], aggregations
        )
        self.late_requests = Table(spark, f"{folder}/late_requests")
        self._counted = DeduplicatedTable(spark, f"{folder}/counted", "request_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_access_rows(stream).select(
            *REQUEST_ORDER,
            "received_at",
            "site",
            "status_code",
            "response_bytes",
            "duration_ms",
        )

    def process(self, df: DataFrame, batch: str) -> None:
        is_late = col("received_at") > add_seconds(
            "requested_at", self.max_delay_seconds
        )
        late_df, on_time_df = route(self._counted.append_unseen(df, batch), is_late)
        metrics_df = on_time_df.select(
            "site",
            period_start("requested_at", 60).alias("period_start"),
            lit(1).alias("requests"),
            status_in_class(col("status_code"), 5).cast("int").alias("server_errors"),
            coalesce("response_bytes", lit(0)).alias("response_bytes"),
            col("duration_ms").alias("max_latency_ms"),
        )
        run_concurrently(
            self.spark,
            lambda: self.metrics.merge(metrics_df, batch),
            lambda: self.late_requests.append(late_df, batch),
        )


class Throttler(StreamJob):
    """Rate-limits requests per API key and records in ``decisions`` whether each is allowed.

    Each decision is stored with the resulting token bucket state, so tokens survive restarts. A
    late request triggers a replay of its key from that time slot, updating the affected decisions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket: TokenBucket = TokenBucket()
    ):
        super().__init__(spark, folder)
        self.bucket = bucket
        keys = [KEY, *REQUEST_ORDER]
        self.decisions = UpsertTable(
            spark, f"{folder}/decisions", keys, time="requested_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_access_rows(stream)
            .filter(col(KEY).isNotNull())
            .select(KEY, *REQUEST_ORDER)
        )

    def process(self, df: DataFrame, batch: str) -> None:
        initial_state_df = None
        if self.decisions.exists() and not df.isEmpty():
            replay_df, initial_state_df = self._rewind(df)
            df = df.union(replay_df.select(*df.columns))
        self.decisions.merge(throttle(df, self.bucket, initial_state_df), batch)

    def _rewind(self, requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored requests to replay and each key's bucket state just before them."""
        bucket = self.bucket
        requested_at = col("requested_at")
        replay_start = bucket.slot(bucket.tick(F.min(requested_at))).alias("since")
        # A bucket idle for its entire refill time is full, so earlier history can be ignored.
        lookback_start = expr(
            f"(since - {bucket.capacity}) div {bucket.ticks_per_micro} - 1"
        )
        affected_keys = Lookup(
            requests_df.groupBy(KEY).agg(replay_start), horizon=F.min(lookback_start)
        )
        min_lookback_start = affected_keys.figures["horizon"]

        def filter_recent(stored_df: DataFrame) -> DataFrame:
            is_recent = bucket.tick(requested_at) >= col("since") - bucket.capacity
            candidates_df = stored_df.filter(
                build_replay_filter(
                    affected_keys.rows, KEY, lookback_start, "requested_at"
                )
            )
            return affected_keys.onto(candidates_df, [KEY]).filter(is_recent)

        recent_df = checkpoint(
            self.decisions.read(since=min_lookback_start, restrict=filter_recent)
        )
        replay_df, prior_df = route(
            recent_df, bucket.tick(requested_at) >= col("since")
        )
        return replay_df, prior_df.groupBy(KEY).agg(F.max("empty_at").alias("empty_at"))
