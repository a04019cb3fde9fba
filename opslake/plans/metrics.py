"""Queries for metric statistics, alarms and usage costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.functions.times import parse_utc
from opslake.jobs.monitoring import find_anomalies
from opslake.operators import alarms, costs
from opslake.operators.metrics import compute_period_statistics
from opslake.plans.common import create_temp_table
from opslake.sources.tables import read_table, stream_table
from opslake.storage import make_unique_path
from opslake.streaming.alarms import AlarmWatcher
from opslake.streaming.prompt_alarms import LowLatencyAlarms
from opslake.streaming.standard import request_alerts
from opslake.streaming.windows import MetricWindows


def metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute and five-minute statistics for each series."""
    return create_temp_table(spark, "metric-statistics").append(
        compute_period_statistics(_read_metric_points(spark, data_dir))
    )


def closed_metric_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute statistics per series, flagging windows closed by the watermark."""
    job = MetricWindows(spark, make_unique_path(spark, "metric-windows"))
    return job.drain(stream_table(spark, data_dir, "metric_points")).windows()


def metric_anomaly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against the baseline, per series and hour, for the last two days."""
    cutoff = parse_utc("2025-03-30 00:00:00")
    return find_anomalies(
        _read_metric_points(spark, data_dir),
        cutoff,
        create_temp_table(spark, "baselines"),
    )


def alarm_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alarm's state for every period that has a sample."""
    alarm_lookup = alarms.build_alarm_lookup(read_table(spark, data_dir, "alarm_rules"))
    period_aggregates = alarms.aggregate_periods(
        _read_metric_points(spark, data_dir), alarm_lookup
    )
    return alarms.evaluate_periods(period_aggregates, alarm_lookup).select(
        *alarms.ALARM, "period_start", "statistic_value", "breaching", "alarm_state"
    )


def alarm_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alarm state transitions and send notifications as samples arrive."""
    job = AlarmWatcher(
        spark,
        make_unique_path(spark, "alarms"),
        read_table(spark, data_dir, "alarm_rules"),
    )
    job.drain(stream_table(spark, data_dir, "metric_points")).flush()
    return job.transitions()


def alarm_retractions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-latency alarm notifications, flagging those retracted or added by late data."""
    rules = read_table(spark, data_dir, "alarm_rules")
    job = LowLatencyAlarms(spark, make_unique_path(spark, "prompt-alarms"), rules)
    return (
        job.drain(stream_table(spark, data_dir, "metric_points"))
        .flush()
        .notifications()
    )


def alarm_episode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode of a function's error alarm with the errors logged during it."""
    return alarms.find_error_episodes(
        _read_metric_points(spark, data_dir), read_table(spark, data_dir, "log_lines")
    )


def sliding_request_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum document store requests over 15-minute sliding windows, alerting above 10,000."""
    job = request_alerts(spark, make_unique_path(spark, "request-alerts"))
    job.drain(stream_table(spark, data_dir, "metric_points"))
    return job.windows.read().withColumnRenamed("total", "total_requests")


def usage_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage and cost for each function, log, API, event source and bucket."""
    table_names = ("log_lines", "request_log", "storage_events", "object_listings")
    usage = costs.meter_usage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return create_temp_table(spark, "costs").append(costs.price_usage(usage))


def _read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")
