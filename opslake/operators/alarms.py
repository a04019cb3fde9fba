"""Evaluate threshold alarms over metric samples.

Samples are first aggregated to one row per alarm and period. Window functions run over those rows,
so window size depends on the time span rather than on how many samples a resource emits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    unix_seconds,
    when,
)

from opslake.functions.conditions import holds
from opslake.functions.times import period_start, add_seconds
from opslake.operators.joins import Lookup
from opslake.operators.logs import FUNCTION_GROUPS, has_error_tag, filter_log_groups
from opslake.operators.metrics import get_metric_samples, drop_null_samples

ALARM = ["rule_name", "resource_name"]

# Functions that merge a period's partial aggregates when its samples span multiple batches.
PERIOD_AGGREGATES = {"samples": F.sum, "value_sum": F.sum, "value_max": F.max}


def build_alarm_lookup(rules: DataFrame) -> Lookup:
    """Build the alarm rule lookup used by the functions in this module."""
    return Lookup(rules.withColumnRenamed("resource_name", "only_resource"))


def join_samples_to_rules(samples: DataFrame, rule_lookup: Lookup) -> DataFrame:
    """Join each non-null sample to its matching rules and add each rule's ``period_start``."""
    resource_filter = col("only_resource")
    joined = rule_lookup.onto(
        drop_null_samples(samples), ["metric_namespace", "metric_name"]
    )
    return joined.filter(
        resource_filter.isNull() | (resource_filter == col("resource_name"))
    ).withColumn("period_start", period_start("measured_at", col("period_seconds")))


def aggregate_samples(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``PERIOD_AGGREGATES`` grouped by alarm, period and ``extra_keys``.

    ``samples`` is the output of ``join_samples_to_rules``.
    """
    return samples.groupBy(*ALARM, "period_start", *extra_keys).agg(
        count("*").alias("samples"),
        F.sum("metric_value").alias("value_sum"),
        F.max("metric_value").alias("value_max"),
    )


def aggregate_periods(samples: DataFrame, rule_lookup: Lookup) -> DataFrame:
    """Compute ``PERIOD_AGGREGATES`` for every rule, resource and period that has samples."""
    return aggregate_samples(
        join_samples_to_rules(samples.drop("received_at"), rule_lookup)
    )


def evaluate_periods(aggregates: DataFrame, rule_lookup: Lookup) -> DataFrame:
    """Add ``statistic_value``, ``breaching`` and ``alarm_state`` to each aggregated period."""
    statistic = col("statistic")
    value = col("statistic_value")
    threshold = col("threshold")
    statistic_expr = (
        when(statistic == "Sum", col("value_sum"))
        .when(statistic == "Average", col("value_sum") / col("samples"))
        .when(statistic == "Maximum", col("value_max"))
    )
    is_less_than = col("comparison") == "LessThanThreshold"
    periods = (
        rule_lookup.onto(aggregates, ["rule_name"])
        .withColumn("statistic_value", statistic_expr)
        .withColumn(
            "breaching",
            when(is_less_than, value < threshold).otherwise(value > threshold),
        )
    )
    run_seconds = unix_seconds("period_end") - unix_seconds("run_start")
    required_seconds = col("evaluation_periods").cast("long") * col("period_seconds")
    state = when(run_seconds >= required_seconds, "ALARM").otherwise("OK")
    return _add_breach_runs(periods, ALARM).withColumn("alarm_state", state)


def detect_state_changes(evaluated_periods: DataFrame) -> DataFrame:
    """Return the periods where an alarm transitions to a ``new_state``. The initial state is OK.

    Periods without samples count as OK, so an alarm clears at the start of a gap. Gaps are never
    filled in: the first period after a gap emits that transition along with its own.
    """
    window = Window.partitionBy(*ALARM).orderBy("period_start")
    state = col("alarm_state")
    start = col("period_start")
    alarm_until = col("alarm_until")

    def build_transition(
        condition: Column, timestamp: Column, new_state: Column
    ) -> Column:
        return when(
            condition,
            struct(timestamp.alias("period_start"), new_state.alias("new_state")),
        )

    transitions = array(
        build_transition(
            alarm_until < start, timestamp=alarm_until, new_state=lit("OK")
        ),
        build_transition(
            (state == "ALARM") != holds(alarm_until == start),
            timestamp=start,
            new_state=state,
        ),
    )
    previous_alarm_end = lag(when(state == "ALARM", col("period_end"))).over(window)
    with_alarm_end = evaluated_periods.withColumn("alarm_until", previous_alarm_end)
    return with_alarm_end.select(*ALARM, inline(array_compact(transitions)))


def find_error_episodes(
    samples: DataFrame,
    log_lines: DataFrame,
    threshold: float = 5,
    period_seconds: int = 300,
) -> DataFrame:
    """Find runs of periods where a function's errors exceed ``threshold``, with error log stats.

    Episodes consist of whole periods, so log lines are aggregated per period and matched to their
    episode with an equi-join instead of a range join.
    """
    join_keys = ["resource_name", "period_start"]
    error_samples = get_metric_samples(samples, "function", "Errors")
    periods = (
        error_samples.groupBy(
            "resource_name",
            period_start("measured_at", period_seconds).alias(join_keys[1]),
        )
        .agg(F.sum("metric_value").alias("errors"))
        .filter(col("errors") > threshold)
        .withColumns({"breaching": lit(True), "period_seconds": lit(period_seconds)})
    )
    error_lines = filter_log_groups(
        log_lines.filter(has_error_tag()), FUNCTION_GROUPS, "resource_name"
    )
    log_stats = (
        error_lines.select(
            "resource_name", struct("logged_at", "line_id", "message").alias("line")
        )
        .distinct()
        .groupBy(
            "resource_name",
            period_start("line.logged_at", period_seconds).alias(join_keys[1]),
        )
        .agg(count("*").alias("lines"), F.min("line").alias("first_line"))
    )
    return (
        _add_breach_runs(periods.join(log_stats, join_keys, "left"), ["resource_name"])
        .groupBy("resource_name", col("run_start").alias("episode_start"))
        .agg(
            F.max("period_end").alias("episode_end"),
            F.max("errors").alias("peak_errors"),
            coalesce(F.sum("lines"), lit(0)).alias("error_lines"),
            F.min("first_line")["message"].alias("first_message"),
        )
    )


def _add_breach_runs(periods: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Add ``period_end`` and, for breaching periods, the ``run_start`` of their consecutive run."""
    window = Window.partitionBy(*partition_keys).orderBy("period_start")
    breaching = col("breaching")
    start = col("period_start")
    continues_run = holds(lag(when(breaching, col("period_end"))).over(window) == start)
    return (
        periods.withColumn("period_end", add_seconds(start, col("period_seconds")))
        .withColumn("run_start", when(~continues_run, start))
        .withColumn("run_start", when(breaching, F.max("run_start").over(window)))
    )
