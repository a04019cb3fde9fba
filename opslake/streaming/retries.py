"""Delivers deduplicated events to a target, retrying failures with exponential backoff."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from opslake.execution import checkpoint_with, flat_map_rows, run_concurrently
from opslake.functions.times import MICROS_PER_SECOND, add_seconds
from opslake.operators.events import RETRY_POLICIES, RetryPolicy, event_time
from opslake.operators.shaping import route
from opslake.sinks.tables import DeduplicatedTable, Table
from opslake.streaming import state
from opslake.streaming.job import StreamJob

# Called on executors with an event and the attempt number; returns True if the event is accepted.
Target = Callable[[dict, int], bool]

_MAX_TIME = 2**62
_PENDING_COLUMNS = ["event", "attempt_no", "due"]
_ATTEMPT_SCHEMA = (
    "attempt_no int, due bigint, age_seconds bigint, outcome string, error string"
)


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff settings: initial delay, multiplier and maximum delay."""

    first_seconds: int = 30
    factor: int = 2
    max_seconds: int = 3600

    def after(self, attempt_no: int) -> int:
        """Return the delay in seconds after the given attempt fails."""
        return min(
            self.first_seconds * self.factor ** (attempt_no - 1), self.max_seconds
        )


class EventRetrier(StreamJob):
    """Calls ``target`` for each event until it succeeds or the source's retry policy is exhausted.

    The first attempt is due on arrival. Retries stay pending, even across restarts, until the
    stream or ``advance`` reaches their due time. An exception from the target counts as a failed
    attempt. Each full event is written once, to ``delivered`` or, with a ``reason``, to
    ``dead_letters``. The target sees the same attempt number twice only if Spark reruns a task.

    Spark's state store drops duplicates within the maximum allowed event age, then evicts the
    event. Older events are checked against the stored attempts, so deduplication has no time limit.
    """

    settings = state.ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: Target,
        policies: Mapping[str, RetryPolicy] = RETRY_POLICIES,
        default: RetryPolicy = RetryPolicy(),
        backoff: Backoff = Backoff(),
    ):
        super().__init__(spark, folder)
        self.delivered = Table(spark, f"{folder}/delivered")
        self.dead_letters = Table(spark, f"{folder}/dead_letters")
        self._calls = DeduplicatedTable(spark, f"{folder}/calls", "event_id")
        self._attempt = partial(_run_attempts, target, dict(policies), default, backoff)
        self._memory_seconds = max(
            p.max_age_seconds for p in (default, *policies.values())
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Watermark on processing time so that no event is dropped as late.
        events_df = stream.select("event_id", "received_at", struct("*").alias("event"))
        timestamped_df = events_df.withColumn("seen_at", current_timestamp())
        watermarked_df = timestamped_df.withWatermark(
            "seen_at", f"{self._memory_seconds} seconds"
        )
        return watermarked_df.dropDuplicatesWithinWatermark(["event_id"])

    def process(self, df: DataFrame, batch: str) -> None:
        arrival_micros = unix_micros("received_at")
        df, metrics = checkpoint_with(df, clock=F.max(arrival_micros))
        if metrics["clock"] is not None or not self._calls.exists():
            bounds = (
                add_seconds("seen_at", sign * self._memory_seconds) for sign in (-1, 1)
            )
            recent_df, out_of_range_df = route(df, col("received_at").between(*bounds))
            new_df = recent_df.union(self._calls.unseen(out_of_range_df))
            self._call(
                new_df.select("event", lit(1), arrival_micros),
                metrics["clock"] or 0,
                batch,
            )
        self._publish()

    def advance(self, until: datetime | None = None) -> Self:
        """Run attempts due by ``until``, or all if omitted. Call only while the job is stopped."""
        clock = (
            _MAX_TIME if until is None else round(until.timestamp() * MICROS_PER_SECOND)
        )
        empty_df = self._waiting().select(*_PENDING_COLUMNS).limit(0)
        self._call(empty_df, clock, f"advance-{self._calls.version()}")
        self._publish()
        return self

    def attempts(self) -> DataFrame:
        """Return completed attempts, with ``outcome`` expired, delivered, exhausted or retry."""
        attempts_df = self._calls.read().filter(col("outcome") != "waiting")
        due_at = timestamp_micros("due").alias("due_at")
        return attempts_df.select(
            "event_id", "attempt_no", due_at, "age_seconds", "outcome", "error"
        )

    def compact(self) -> None:
        # Commit the batch ID to the outputs first so that completed events are not republished.
        self._publish()
        batch = f"compact-{self._calls.version()}"
        for output in (self.delivered, self.dead_letters):
            output.replace(output.read(), batch)
        attempts_df = self._calls.read().filter(col("outcome") != "waiting")
        self._calls.replace(attempts_df.union(self._waiting()), batch)

    def _waiting(self) -> DataFrame:
        """Return pending attempts from the latest batch, as each batch carries them forward."""
        latest_batch_df = self._calls.read_batches(self._calls.batches()[-1:])
        return latest_batch_df.filter(col("outcome") == "waiting")

    def _call(self, new_df: DataFrame, clock: int, batch: str) -> None:
        """Run the attempts that are due. This write is the only action that calls the target."""
        pending_df = (
            new_df.union(self._waiting().select(*_PENDING_COLUMNS))
            if self._calls.exists()
            else new_df
        )
        pending_df = pending_df.toDF(*_PENDING_COLUMNS).select("*", "event.*")
        input_df = pending_df.select(
            *("event_id", "received_at", "event", "attempt_no", "due"),
            unix_micros(event_time()).alias("happened"),
            col("event").alias("offered"),
        )
        input_cols = ["offered", "happened", "attempt_no", "due"]
        attempts_df = flat_map_rows(
            input_df, input_cols, partial(self._attempt, clock), _ATTEMPT_SCHEMA
        )
        event = when(col("outcome") != "retry", col("event"))
        self._calls.append(attempts_df.withColumn("event", event), batch)

    def _publish(self) -> None:
        """Append the completed events of all unpublished batches to the output tables."""

        def publish_missing_batches(
            table: Table, outcomes: list[str], *columns: str
        ) -> None:
            for batch in sorted(set(self._calls.batches()) - set(table.batches())):
                completed_df = self._calls.read_batches([batch]).filter(
                    col("outcome").isin(outcomes)
                )
                table.append(
                    completed_df.selectExpr("event.*", "attempt_no", *columns), batch
                )

        dead_letter_args = ["expired", "exhausted"], "outcome AS reason", "error"
        run_concurrently(
            self.spark,
            lambda: publish_missing_batches(self.delivered, ["delivered"]),
            lambda: publish_missing_batches(self.dead_letters, *dead_letter_args),
        )


def _run_attempts(
    target: Target,
    policies: Mapping[str, RetryPolicy],
    default: RetryPolicy,
    backoff: Backoff,
    clock: int,
    event: dict,
    happened: int,
    first_no: int,
    due: int,
) -> Iterator[tuple]:
    """Yield ``_ATTEMPT_SCHEMA`` rows through the final attempt or the first due after ``clock``."""
    policy = policies.get(event["event_source"], default)
    for attempt_no in count(first_no):
        age_seconds = (due - happened) // MICROS_PER_SECOND
        error = None
        if due > clock:
            outcome = "waiting"
        elif age_seconds > policy.max_age_seconds:
            outcome = "expired"
        else:
            outcome = "retry" if attempt_no < policy.max_attempts else "exhausted"
            try:
                outcome = "delivered" if target(event, attempt_no) else outcome
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        yield attempt_no, due, age_seconds, outcome, error
        if outcome != "retry":
            return
        due += backoff.after(attempt_no) * MICROS_PER_SECOND
