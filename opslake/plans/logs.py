"""Queries over the text logs and the operation log."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from opslake.execution import run_concurrently
from opslake.functions.text import is_non_empty
from opslake.jobs.housekeeping import AccessLog, RetainedLog, purge_log
from opslake.operators import lineage, logs
from opslake.operators.templates import count_templates
from opslake.plans.common import NOW, create_temp_log
from opslake.sources.tables import read_table, stream_table
from opslake.storage import make_unique_path
from opslake.streaming.alarms import ErrorCounter
from opslake.streaming.invocations import InvocationTracker
from opslake.streaming.logged import LoggedStream


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid access log lines into a typed table and quarantine the invalid ones."""
    access_log = AccessLog(spark, make_unique_path(spark, "access-log"))
    access_log.ingest(_lines(spark, data_dir))
    return access_log.requests.read().drop("received_at", "request_date")


def server_error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access log lines for requests with status 500."""
    return logs.filter_requests_by_field(_lines(spark, data_dir), "status", 500)


def recent_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 lines containing "ERROR" per log group from the last hour."""
    return logs.find_latest_matches(
        _lines(spark, data_dir), "ERROR", NOW - timedelta(hours=1), NOW
    )


def error_line_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error-tagged lines per log group and five-minute window, with an alarm above five."""
    job = ErrorCounter(spark, make_unique_path(spark, "error-counters"))
    return job.drain(stream_table(spark, data_dir, "log_lines")).alarms()


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each error message template per function and day."""
    return count_templates(_lines(spark, data_dir))


def function_invocation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invocation counts and durations per function and minute."""
    return logs.compute_invocation_metrics(_lines(spark, data_dir))


def function_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invocation's start and end times, and whether it ended within five minutes."""
    job = InvocationTracker(spark, make_unique_path(spark, "invocations"))
    return job.drain(stream_table(spark, data_dir, "log_lines")).outcomes(NOW)


def log_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge lines past their retention period and report data retained and freed per log group."""
    log = RetainedLog(spark, make_unique_path(spark, "kept-lines"))
    return purge_log(_lines(spark, data_dir), log, NOW)


def stream_operation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows read, written and skipped by each of three streams, using their shared log."""
    has_bucket_and_key = is_non_empty(col("detail.bucket.name")) & is_non_empty(
        col("detail.object.key")
    )
    streams = {
        "store_events": ("storage_events", has_bucket_and_key),
        "store_samples": ("metric_points", isnotnull("metric_value")),
        "store_errors": ("log_lines", logs.has_error_tag()),
    }
    log, tasks = create_temp_log(spark), []
    for operation, (table, predicate) in streams.items():
        job = LoggedStream(
            spark, make_unique_path(spark, operation), log, operation, predicate
        )
        tasks.append(partial(job.drain, stream_table(spark, data_dir, table)))
    run_concurrently(spark, *tasks)
    return logs.compute_stream_totals(log.read(), list(streams))


def operation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entries, failures, rows loaded and the latest error per operation and day."""
    return logs.summarize_operations(read_table(spark, data_dir, "operation_log"))


def operation_latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10 log entries for each operation."""
    return logs.get_latest_operations(read_table(spark, data_dir, "operation_log"))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all files and tables downstream of each source file, with the shortest path length."""
    return lineage.find_descendants(
        lineage.extract_lineage_edges(read_table(spark, data_dir, "operation_log"))
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")
