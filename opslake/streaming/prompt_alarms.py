"""Sends alarm notifications as soon as a period closes, and corrects them for late samples."""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import first_matching_case, holds
from opslake.functions.times import add_seconds
from opslake.operators import alarms
from opslake.operators.alarms import ALARM, PERIOD_AGGREGATES
from opslake.operators.joins import Lookup, join_lookup
from opslake.sinks.keyed import KeyedTable, AggregateTable, UpsertTable
from opslake.sinks.tables import Table
from opslake.streaming.job import StreamJob, TableSource, current

_PERIOD_KEY = [*ALARM, "period_start"]
_TRANSITION_KEY = [*_PERIOD_KEY, "new_state"]


class LowLatencyAlarms(StreamJob):
    """Evaluates the alarm ``rules`` on a stream ordered by ``received_at``.

    A period's state transition is emitted once a sample for a later period arrives. Any further
    samples for the closed period are *late*. Late samples are never dropped, so each alarm is
    evaluated both with and without them, starting at the earliest period affected by the batch.

    ``messages`` stores the ``action`` sent to the receiver: ``notify`` exactly once per transition,
    then ``withdraw`` or ``reinstate`` whenever late samples invalidate or restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: TableSource):
        super().__init__(spark, folder)
        self.messages = Table(spark, f"{folder}/messages")
        self._catalogue = alarms.build_alarm_lookup(current(rules))
        time_col = "period_start"
        arrival_aggs = {"received_at": F.min}
        self._arrivals = AggregateTable(
            spark, f"{folder}/arrivals", _PERIOD_KEY, arrival_aggs, time_col
        )
        self._tallies = AggregateTable(
            spark,
            f"{folder}/tallies",
            [*_PERIOD_KEY, "late"],
            PERIOD_AGGREGATES,
            time_col,
        )
        self._statuses = UpsertTable(
            spark, f"{folder}/statuses", _TRANSITION_KEY, time_col
        )
        self._latest = AggregateTable(
            spark, f"{folder}/latest", ALARM, {time_col: F.max}
        )

    def process(self, df: DataFrame, batch: str) -> None:
        matched_df = alarms.join_samples_to_rules(df, self._catalogue)
        samples_df = checkpoint(
            matched_df.select(*_PERIOD_KEY, "received_at", "metric_value")
        )
        periods_df = self._arrivals.merge(samples_df, batch).select(*_PERIOD_KEY)
        affected_alarms = self._touched(periods_df)

        # There is one row per period, so the time range bounds the window partition size.
        latest_first = Window.partitionBy(*ALARM).orderBy(desc("period_start"))
        closed_at = F.min("received_at").over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        close_times_df = _read_alarm_rows_since(
            self._arrivals, affected_alarms, "since"
        ).select(*_PERIOD_KEY, closed_at)
        flagged_df = join_lookup(
            samples_df, close_times_df.toDF(*_PERIOD_KEY, "closed_at"), _PERIOD_KEY
        )
        flagged_df = flagged_df.withColumn(
            "late", holds(col("received_at") > col("closed_at"))
        )
        self._tallies.merge(
            alarms.aggregate_samples(flagged_df, "late"), batch, one_per_key=True
        )

        is_closed = col("period_start") < col("last_period")
        self._tell(self._revised(affected_alarms), is_closed, batch)
        self._latest.merge(periods_df, batch)

    def flush(self) -> Self:
        """Emit pending transitions for each alarm's last period once the input has ended."""
        pending_df = self._statuses.read().filter(isnull("told"))
        self._tell(pending_df, lit(True), f"{self._latest.batches()[-1]}-flush")
        return self

    def notifications(self) -> DataFrame:
        """Return the transitions emitted so far, each with its ``status``.

        The status is ``withdrawn`` if the transition occurs only without late samples, ``missed``
        if it occurs only with them, and ``confirmed`` if it occurs in both cases.
        """
        return self._statuses.read().dropna().drop("told")

    def _touched(self, periods_df: DataFrame) -> Lookup:
        """Return each affected alarm's re-evaluation start ``since`` and lookback ``lead_in``."""
        if self._latest.exists():
            # Include the previous latest period: it may now be closed and followed by a gap.
            periods_df = periods_df.union(self._latest.read_matching(periods_df))
        ranges_df = periods_df.groupBy(*ALARM).agg(
            F.min("period_start").alias("since"),
            F.max("period_start").alias("last_period"),
        )
        lookback_seconds = col("evaluation_periods").cast("long") * col(
            "period_seconds"
        )
        lookback_start = add_seconds("since", -lookback_seconds).alias("lead_in")
        return Lookup(
            self._catalogue.onto(ranges_df, ["rule_name"]).select(
                *ranges_df.columns, lookback_start
            ),
            earliest=F.min(unix_micros("lead_in")),
        )

    def _revised(self, affected_alarms: Lookup) -> DataFrame:
        """Return affected transitions with their ``status`` (null if obsolete) and ``told`` flag."""
        aggregates_df = checkpoint(
            _read_alarm_rows_since(self._tallies, affected_alarms, "lead_in")
        )
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in PERIOD_AGGREGATES.items()
        )

        def detect_transitions(df: DataFrame, flag_col: str) -> DataFrame:
            evaluated_df = alarms.evaluate_periods(df, self._catalogue)
            return alarms.detect_state_changes(evaluated_df).withColumn(
                flag_col, lit(True)
            )

        on_time_df = detect_transitions(aggregates_df.filter(~col("late")), "sent")
        corrected_df = detect_transitions(
            aggregates_df.groupBy(*_PERIOD_KEY).agg(*agg_exprs), "real"
        )
        cases = {"withdrawn": isnull("real"), "missed": isnull("sent")}
        status = first_matching_case(cases, "confirmed").alias("status")
        transitions_df = on_time_df.join(corrected_df, _TRANSITION_KEY, "full").select(
            *_TRANSITION_KEY, status
        )
        if self._statuses.exists():
            previous_df = _read_alarm_rows_since(
                self._statuses, affected_alarms, "since"
            ).drop("status")
            transitions_df = transitions_df.join(previous_df, _TRANSITION_KEY, "full")
        else:
            transitions_df = transitions_df.withColumn(
                "told", lit(None).cast("boolean")
            )
        return affected_alarms.onto(transitions_df, ALARM).filter(
            col("period_start") >= col("since")
        )

    def _tell(self, transitions_df: DataFrame, is_closed: Column, batch: str) -> None:
        """Emit new actions. ``told`` is a transition's last reported validity, null if unsent."""
        reported_valid = col("told")
        is_valid = holds(col("status") != "withdrawn")
        is_new = reported_valid.isNull() & is_closed & isnotnull("status")
        actions = array(
            when(is_new, "notify"),
            when((is_new | reported_valid) & ~is_valid, "withdraw"),
            when(~reported_valid & is_valid, "reinstate"),
        )
        new_reported_valid = when(is_new | reported_valid.isNotNull(), is_valid)
        transitions_df = checkpoint(
            transitions_df.withColumns({"actions": actions, "told": new_reported_valid})
        )
        action = explode(array_compact("actions")).alias("action")
        self.messages.append(transitions_df.select(*_TRANSITION_KEY, action), batch)
        self._statuses.merge(
            transitions_df.select(*_TRANSITION_KEY, "status", "told"), batch
        )


def _read_alarm_rows_since(
    table: KeyedTable, affected_alarms: Lookup, start_col: str
) -> DataFrame:
    """Read each affected alarm's stored rows for periods at or after its ``start_col`` value."""

    def filter_affected(stored_df: DataFrame) -> DataFrame:
        filtered_df = affected_alarms.onto(stored_df, ALARM).filter(
            col("period_start") >= col(start_col)
        )
        return filtered_df.select(*stored_df.columns)

    return table.read(
        since=affected_alarms.figures["earliest"], restrict=filter_affected
    )
