"""Runs streaming jobs on the standard tables, checkpointing to a folder so they can resume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opslake.operators.grants import union_grants_and_uploads
from opslake.operators.steps import validate_text
from opslake.sources.contents import with_storage_location
from opslake.sources.tables import read_table, stream_table
from opslake.streaming import (
    alarms,
    events,
    expiry,
    grants,
    invocations,
    items,
    messages,
    prompt_alarms,
    retries,
    traffic,
    uploads,
    windows,
)


def as_recorded(event: dict, attempt_no: int) -> bool:
    """Replay a recorded delivery by rejecting the event's first ``failed_attempts`` attempts."""
    return attempt_no > event["failed_attempts"]


replay_retrier = partial(retries.EventRetrier, target=as_recorded)
request_alerts = partial(
    alarms.SlidingAlerts,
    namespace="document_store",
    metric="MongoRequestsCount",
    threshold=10_000,
)
text_validation = partial(events.FileProcessor, step=validate_text)
ordered_alarms = partial(alarms.AlarmWatcher, arrives_in_order=True)

# Maps each job name to (job factory, source table, *lookup tables).
STREAM_JOBS = {
    "workbook-arrivals": (uploads.WorkbookArrivals, "stored_files"),
    "blob-metadata": (uploads.BlobMetadata, "stored_files"),
    "blob-copies": (uploads.BlobCopier, "stored_files"),
    "extraction": (events.ArchiveExtractor, "storage_events", "stored_files"),
    "event-metadata": (events.EventMetadata, "storage_events"),
    "enrichment": (events.EventEnricher, "storage_events", "object_listings"),
    "text-validation": (text_validation, "storage_events", "stored_files"),
    "blob-events": (events.BlobEventLogger, "storage_events"),
    "dead-letters": (events.DeadLetterRouter, "storage_events"),
    "retries": (replay_retrier, "storage_events"),
    "live-objects": (events.LiveObjects, "storage_events"),
    "upload-grants": (grants.GrantMatcher, "storage_events"),
    "messages": (messages.MessageFanOut, "function_calls"),
    "item-changes": (items.ItemChanges, "item_writes"),
    "open-items": (items.SchemalessItems, "item_writes"),
    "item-expiry": (expiry.ItemExpiry, "item_writes"),
    "error-counters": (alarms.ErrorCounter, "log_lines"),
    "invocations": (invocations.InvocationTracker, "log_lines"),
    "traffic-metrics": (traffic.TrafficMetrics, "request_log"),
    "throttle": (traffic.Throttler, "request_log"),
    "alarms": (alarms.AlarmWatcher, "metric_points", "alarm_rules"),
    "ordered-alarms": (ordered_alarms, "metric_points", "alarm_rules"),
    "prompt-alarms": (prompt_alarms.LowLatencyAlarms, "metric_points", "alarm_rules"),
    "metric-windows": (windows.MetricWindows, "metric_points"),
    "request-alerts": (request_alerts, "metric_points"),
}


def start_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    folder: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start one of ``STREAM_JOBS``. Without an ``interval``, process available data and stop."""
    job_factory, source_table, *lookup_tables = STREAM_JOBS[name]
    stream = stream_table(spark, data_dir, source_table, max_files)
    if job_factory is grants.GrantMatcher:
        calls_stream = stream_table(spark, data_dir, "function_calls", max_files)
        stream = union_grants_and_uploads(calls_stream, stream, "files")
    lookup_readers = [
        partial(_read_source_table, spark, data_dir, table) for table in lookup_tables
    ]
    return job_factory(spark, folder, *lookup_readers).start(
        _with_location_if_stored_files(stream, source_table), interval
    )


def _read_source_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _with_location_if_stored_files(read_table(spark, data_dir, table), table)


def _with_location_if_stored_files(df: DataFrame, table: str) -> DataFrame:
    return with_storage_location(df) if table == "stored_files" else df
