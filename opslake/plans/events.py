"""Queries over storage event notifications."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, isnull, lit, posexplode, size

from opslake.execution import run_concurrently
from opslake.jobs.deliveries import deliver_events
from opslake.jobs.people import WORKBOOK_PATTERN, WORKBOOK_PREFIX
from opslake.jobs.serving import SortedTable
from opslake.jobs.workflow import WorkbookWorkflow
from opslake.operators import events, object_history, routing
from opslake.operators.calls import extract_file_paths
from opslake.operators.deliveries import DeliveryLimits
from opslake.operators.grants import union_grants_and_uploads
from opslake.operators.keys import latest_by_key
from opslake.operators.steps import validate_text
from opslake.plans.common import NOW, create_temp_table, stored_files
from opslake.sinks.tables import Table
from opslake.sources.tables import read_table, stream_table
from opslake.storage import make_unique_path
from opslake.streaming.events import (
    BlobEventLogger,
    DeadLetterRouter,
    EventEnricher,
    EventMetadata,
    FileProcessor,
    LiveObjects,
)
from opslake.streaming.grants import GrantMatcher
from opslake.streaming.retries import EventRetrier
from opslake.streaming.standard import as_recorded


def event_metadata_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply creation and deletion events to the metadata table and return its final state."""
    job = EventMetadata(spark, make_unique_path(spark, "event-metadata")).drain(
        _stream_events(spark, data_dir)
    )
    return job.metadata.read().drop("processed_at")


def event_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each creation event with metadata from the object listings, where available."""
    read_listings = partial(read_table, spark, data_dir, "object_listings")
    job = EventEnricher(spark, make_unique_path(spark, "enrichment"), read_listings)
    job.drain(_stream_events(spark, data_dir))
    return job.enriched.read().drop("received_at", "result", "error", "status")


def event_file_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate new source bucket files as text, returning character and line counts or an error."""
    read_files = partial(stored_files, spark, data_dir)
    job = FileProcessor(
        spark, make_unique_path(spark, "validation"), read_files, validate_text
    )
    results = job.drain(_stream_events(spark, data_dir)).results.read()
    counts = from_json("result", "char_count bigint, line_count bigint")
    return results.withColumn("counts", counts).select(
        "event_id", "object_key", "status", "status_code", "counts.*", "error"
    )


def file_metadata_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored file metadata for each transfer or conversion request."""
    items = events.build_metadata_items(_read_events(spark, data_dir)).filter(
        isnull("reason")
    )
    table = SortedTable(
        spark, make_unique_path(spark, "file-metadata"), ["bucket", "file_path"]
    )
    table.store(
        latest_by_key(items.drop("reason"), table.keys, object_history.EVENT_ORDER)
    )
    requests = extract_file_paths(read_table(spark, data_dir, "function_calls"))
    return table.get_all(requests.withColumn("bucket", lit("files"))).select(
        *requests.columns, "found", "file_size", "event_type", "event_time", "event_id"
    )


def blob_event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log blob creation events with the blob URL and an excerpt of the event payload."""
    job = BlobEventLogger(spark, make_unique_path(spark, "blob-events")).drain(
        _stream_events(spark, data_dir)
    )
    return job.log.read().drop("received_at")


def event_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each event was delivered or dead-lettered, and why."""
    job = DeadLetterRouter(spark, make_unique_path(spark, "deliveries")).drain(
        _stream_events(spark, data_dir)
    )
    routed = job.delivered.read().union(job.dead_letters.read())
    return routed.select("event_id", "event_source", "age_seconds", "route", "reason")


def event_retry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivery attempts, simulating the number of failures recorded on each event."""
    job = EventRetrier(spark, make_unique_path(spark, "retries"), as_recorded)
    return job.drain(_stream_events(spark, data_dir)).advance().attempts().drop("error")


def live_objects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that still exist in either store after all events are applied."""
    job = LiveObjects(spark, make_unique_path(spark, "live-objects"))
    return job.drain(_stream_events(spark, data_dir)).objects()


def upload_grant_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each upload grant to the uploads made within its lifetime, keeping unused grants."""
    calls = stream_table(spark, data_dir, "function_calls")
    job = GrantMatcher(spark, make_unique_path(spark, "grants"))
    return job.drain(
        union_grants_and_uploads(calls, _stream_events(spark, data_dir), "files")
    ).grants.read()


def event_rule_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events against pattern rules and write the matches partitioned by rule."""
    matches = routing.match_patterns(
        _read_events(spark, data_dir), _rules(spark, data_dir)
    )
    return create_temp_table(spark, "routed-events", "rule_name").append(matches)


def blob_subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blob events that match each subscription."""
    return routing.match_subscriptions(
        _read_events(spark, data_dir), _rules(spark, data_dir)
    )


def event_delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each subscription's events both individually and in batches of up to 10 and 4 KB."""

    def deliver_with_limits(setting: str, limits: DeliveryLimits) -> DataFrame:
        outbox = create_temp_table(spark, "deliveries")
        deliveries = deliver_events(
            _read_events(spark, data_dir), _rules(spark, data_dir), outbox, limits
        )
        totals = {
            "delivery_events": size("events"),
            "delivery_bytes": expr(
                "aggregate(events.event_bytes, 0L, (a, b) -> a + b)"
            ),
        }
        exploded = deliveries.withColumns(totals).select(
            "*", posexplode("events").alias("at", "event")
        )
        return exploded.select(
            lit(setting).alias("setting"),
            "rule_name",
            "event.event_id",
            "event.event_bytes",
            "delivery_no",
            (col("at") + 1).alias("position"),
            *totals,
        )

    unbatched, batched = run_concurrently(
        spark,
        lambda: deliver_with_limits("default", DeliveryLimits()),
        lambda: deliver_with_limits(
            "packed", DeliveryLimits(max_events=10, max_kilobytes=4)
        ),
    )
    return unbatched.union(batched)


def workflow_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trigger events for people workbooks and write a JSON start request for each."""
    storage_events = _read_events(spark, data_dir)
    triggers = events.find_workflow_triggers(
        storage_events, "etl", WORKBOOK_PREFIX, WORKBOOK_PATTERN
    )
    requests = Table(
        spark, make_unique_path(spark, "start-requests"), file_format="json"
    )
    requests.append(triggers.select(col("file_name").alias("filename")))
    return triggers


def workflow_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input upload, outcome and result file of each workbook workflow run."""
    workflow = WorkbookWorkflow(spark, make_unique_path(spark, "workflow"))
    workflow.run(_read_events(spark, data_dir), stored_files(spark, data_dir))
    return workflow.runs()


def event_input_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each creation event into the JSON payload that its target expects."""
    paths = {
        "bucket": "$.detail.bucket.name",
        "key": "$.detail.object.key",
        "size": "$.detail.object.size",
        "time": "$.event_time",
    }
    creation_events = _read_events(spark, data_dir).filter(
        events.is_object_event(events.OBJECT_CREATED)
    )
    return events.transform_input(
        creation_events, paths, {name: f"<{name}>" for name in paths}
    )


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every object, with each version's lifetime."""
    return object_history.build_version_history(
        events.get_change_events(_read_events(spark, data_dir)), NOW
    )


def soft_delete_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deleted objects and whether each can still be restored."""
    changes = events.get_change_events(_read_events(spark, data_dir), with_blobs=True)
    return object_history.find_soft_deleted(changes, NOW)


def inventory_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each object's events with the latest scan to detect lost notifications."""
    listings = read_table(spark, data_dir, "object_listings")
    return object_history.reconcile(
        events.get_change_events(_read_events(spark, data_dir)), listings
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "storage_events")


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "storage_events")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_rules")
