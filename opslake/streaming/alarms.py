"""Streaming jobs that raise alarms from logs and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, struct, unix_micros, when

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.payloads import to_json_object
from opslake.functions.times import timestamp_literal, period_start, add_seconds
from opslake.operators.alarms import (
    ALARM,
    PERIOD_AGGREGATES,
    build_alarm_lookup,
    evaluate_periods,
    detect_state_changes,
    aggregate_periods,
)
from opslake.operators.joins import Lookup
from opslake.operators.logs import has_error_tag
from opslake.operators.metrics import (
    get_metric_samples,
    compute_sliding_totals,
    drop_null_samples,
)
from opslake.operators.shaping import route
from opslake.sinks.keyed import KeyedTable, AggregateTable, UpsertTable
from opslake.sinks.tables import DeduplicatedTable, Table
from opslake.streaming.job import StreamJob, TableSource, current

_PERIOD_KEY = [*ALARM, "period_start"]
_TRANSITION_KEY = [*_PERIOD_KEY, "new_state"]


class ErrorCounter(StreamJob):
    """Counts tagged error lines per log group and event-time period, including late arrivals."""

    def __init__(self, spark: SparkSession, folder: str, period_seconds: int = 300):
        super().__init__(spark, folder)
        self.period_seconds = period_seconds
        keys = ["log_group", "period_start"]
        self.counters = AggregateTable(
            spark, f"{folder}/counters", keys, {"error_lines": F.sum}
        )
        self._counted = DeduplicatedTable(spark, f"{folder}/counted", "line_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        start = period_start("logged_at", self.period_seconds).alias("period_start")
        return stream.filter(has_error_tag()).select(
            "line_id", "received_at", "log_group", start
        )

    def process(self, rows: DataFrame, batch: str) -> None:
        new_lines = self._counted.append_unseen(rows, batch)
        self.counters.merge(new_lines.withColumn("error_lines", lit(1)), batch)

    def alarms(self, threshold: int = 5) -> DataFrame:
        """Return the counters with ``alarm_state`` set to ALARM above ``threshold``, else OK."""
        state = when(col("error_lines") > threshold, "ALARM").otherwise("OK")
        return self.counters.read().withColumn("alarm_state", state)


class SlidingAlerts(StreamJob):
    """Maintains one metric's sliding-window totals and alert flags in ``windows``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str,
        metric: str,
        threshold: float,
        length: str = "15 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        self.metric = namespace, metric
        self.shape = length, slide
        aggregates = {"total": F.sum, "alert": lambda _name: F.sum("total") > threshold}
        keys = ["resource_name", "window_start", "window_end"]
        self.windows = AggregateTable(spark, f"{folder}/windows", keys, aggregates)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_metric_samples(stream, *self.metric).select(
            "resource_name", "measured_at", "metric_value"
        )

    def process(self, rows: DataFrame, batch: str) -> None:
        self.windows.merge(compute_sliding_totals(rows, *self.shape), batch)


class AlarmWatcher(StreamJob):
    """Evaluates alarm ``rules`` against a stream of metric samples.

    ``transitions`` and ``states`` always reflect all samples so far: each batch re-evaluates the
    affected alarms from the earliest affected period. Each transition is written to
    ``notifications`` once, when it is finalized.

    By default, rows may be delivered in any order, so transitions stay pending until ``flush`` is
    called at the end of the feed. With ``arrives_in_order``, a transition is finalized as soon as
    any further sample for its period would exceed the allowed lateness. If later samples invalidate
    a transition that was already sent, it is written to ``retractions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TableSource,
        max_delay_seconds: int = 600,
        arrives_in_order: bool = False,
    ):
        super().__init__(spark, folder)
        self.max_delay_seconds = max_delay_seconds
        self.arrives_in_order = arrives_in_order
        self.states = UpsertTable(spark, f"{folder}/states", ALARM)
        self.notifications = Table(spark, f"{folder}/notifications")
        self.retractions = Table(spark, f"{folder}/retractions")
        self._sent = UpsertTable(spark, f"{folder}/sent", _PERIOD_KEY)
        self._unsettled = Table(spark, f"{folder}/unsettled")
        self._catalogue = build_alarm_lookup(current(rules))
        self._tallies = AggregateTable(
            spark, f"{folder}/tallies", _PERIOD_KEY, PERIOD_AGGREGATES, "period_start"
        )
        self._transitions = UpsertTable(
            spark, f"{folder}/transitions", _PERIOD_KEY, "period_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deadline = add_seconds("measured_at", self.max_delay_seconds)
        return drop_null_samples(stream).filter(col("received_at") <= deadline)

    def process(self, rows: DataFrame, batch: str) -> None:
        period_stats = aggregate_periods(rows, self._catalogue)
        period_stats, (max_arrival,) = run_concurrently(
            self.spark,
            lambda: self._tallies.merge(period_stats, batch, one_per_key=True),
            rows.agg(F.max(unix_micros("received_at"))).first,
        )
        if self.states.exists():
            evaluated, changes = self._reevaluate(period_stats)
        else:
            evaluated = checkpoint(evaluate_periods(period_stats, self._catalogue))
            changes = detect_state_changes(evaluated)
        changes = self._transitions.merge(changes, batch)

        latest_state = F.max(struct("period_start", "alarm_state")).alias("last")
        states = evaluated.groupBy(*ALARM).agg(latest_state).select(*ALARM, "last.*")
        run_concurrently(
            self.spark,
            lambda: self.states.merge(states, batch),
            lambda: self._notify_settled(changes, max_arrival, batch),
        )

    def transitions(self) -> DataFrame:
        """Return all state transitions derived from the samples processed so far."""
        return self._transitions.read().filter(col("new_state").isNotNull())

    def flush(self) -> None:
        """Send notifications for all pending transitions. Call once the feed has ended."""
        self._notify(self._unsettled.read(), f"{self._unsettled.batches()[-1]}-flush")

    def _reevaluate(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the re-evaluated periods and their transitions (null state if invalidated)."""
        start = col("period_start")
        since = col("since")
        # A gap after an alarm's last period ends the alarm, so re-evaluate that period too.
        periods = updates.select(*_PERIOD_KEY).union(
            self.states.read_matching(updates).select(*_PERIOD_KEY)
        )
        lookback_seconds = col("evaluation_periods").cast("long") * col(
            "period_seconds"
        )
        time_ranges = self._catalogue.onto(
            periods.groupBy(*ALARM).agg(F.min(start).alias("since")), ["rule_name"]
        )
        affected = Lookup(
            time_ranges.select(
                *ALARM, since, add_seconds(since, -lookback_seconds).alias("lead_in")
            ),
            earliest=F.min(unix_micros("lead_in")),
        )

        def read_with_lookback(table: KeyedTable) -> DataFrame:
            def filter_affected(stored: DataFrame) -> DataFrame:
                in_range = affected.onto(stored, ALARM).filter(start >= col("lead_in"))
                return in_range.select(*stored.columns)

            return table.read(
                since=affected.figures["earliest"], restrict=filter_affected
            )

        evaluated = checkpoint(
            evaluate_periods(read_with_lookback(self._tallies), self._catalogue)
        )
        previous = read_with_lookback(self._transitions).dropna().select(*_PERIOD_KEY)
        revised = affected.onto(
            detect_state_changes(evaluated).join(previous, _PERIOD_KEY, "full"), ALARM
        )
        return evaluated, revised.filter(start >= since).select(
            *_PERIOD_KEY, "new_state"
        )

    def _notify_settled(
        self, changes: DataFrame, max_arrival: int | None, batch: str
    ) -> None:
        """Send new and pending changes that are final as of ``max_arrival``; buffer the rest."""
        if self._unsettled.exists():
            pending = self._unsettled.read().join(changes, _PERIOD_KEY, "left_anti")
            changes = changes.unionByName(pending)
        if self.arrives_in_order:
            delay = col("period_seconds") + self.max_delay_seconds
            with_rules = self._catalogue.onto(changes, ["rule_name"])
            finalized, changes = route(
                with_rules,
                add_seconds("period_start", delay) <= timestamp_literal(max_arrival),
            )
            self._notify(finalized.select(*_TRANSITION_KEY), batch)
        self._unsettled.replace(changes.select(*_TRANSITION_KEY), batch)

    def _notify(self, changes: DataFrame, batch: str) -> None:
        """Send changes that differ from each period's last sent state; null means no transition."""
        sent = (
            self._sent.read_matching(changes)
            if self._sent.exists()
            else changes.limit(0)
        )
        joined = changes.join(
            sent.withColumnRenamed("new_state", "sent"), _PERIOD_KEY, "left"
        )
        updates = checkpoint(joined.filter("not new_state <=> sent"))

        def publish(table: Table, state_col: str) -> None:
            rows = updates.select(
                *_PERIOD_KEY, col(state_col).alias("new_state")
            ).dropna()
            table.append(
                rows.withColumn("change_id", md5(to_json_object(*_TRANSITION_KEY))),
                batch,
            )

        run_concurrently(
            self.spark,
            lambda: publish(self.retractions, "sent"),
            lambda: publish(self.notifications, "new_state"),
        )
        self._sent.merge(updates.select(*_TRANSITION_KEY), batch)
