"""Queries over function call requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from opslake.jobs.file_service import prepare_transfers, validate_upload_requests
from opslake.jobs.housekeeping import Queue, trim_queues
from opslake.operators.calls import (
    build_call_log_entries,
    validate_page_requests,
    solve_triangles,
)
from opslake.operators.events import OBJECT_STORE, RetryPolicy
from opslake.operators.uploads import filter_by_bucket
from opslake.plans.common import NOW, create_temp_log, create_temp_table
from opslake.sources.tables import read_table, stream_table
from opslake.storage import make_unique_path
from opslake.streaming.messages import OUTPUTS, MessageFanOut


def upload_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each upload request has a safe object key and an allowed lifetime."""
    quarantine = create_temp_table(spark, "refused-uploads")
    return validate_upload_requests(
        _calls(spark, data_dir), create_temp_log(spark), quarantine
    )


def page_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate table pagination requests and apply defaults and limits."""
    return validate_page_requests(_calls(spark, data_dir))


def transfer_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transfer request is ready to send and, if not, what is missing."""
    uploads = filter_by_bucket(read_table(spark, data_dir, "stored_files"), "files")
    return prepare_transfers(
        _calls(spark, data_dir), uploads, create_temp_table(spark, "transfers")
    )


def triangle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the right triangle measurements or the error for each calculator request."""
    return solve_triangles(_calls(spark, data_dir))


def message_fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each message to the table, queue and topic, and return the delivery outcomes."""
    job = MessageFanOut(spark, make_unique_path(spark, "messages"))
    job.drain(stream_table(spark, data_dir, "function_calls"))
    return job.outcomes.read().drop("called_at", *(f"{name}_error" for name in OUTPUTS))


def queue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained and expired entries in the message and dead-letter queues by enqueue date."""
    messages = _calls(spark, data_dir).filter(col("function_name") == "send_message")
    retries_exhausted = col("failed_attempts") >= RetryPolicy().max_attempts
    events = read_table(spark, data_dir, "storage_events")
    dead_letters = events.filter(
        (col("event_source") == OBJECT_STORE) & retries_exhausted
    )

    def build_queue(
        name: str, df: DataFrame, key_col: str, time_col: str, retention_days: int
    ) -> Queue:
        entries = df.dropDuplicates([key_col]).withColumn("entered_at", col(time_col))
        return Queue(name, entries, timedelta(days=retention_days))

    queues = [
        build_queue("messages", messages, "call_id", "called_at", retention_days=1),
        build_queue(
            "dead_letters", dead_letters, "event_id", "received_at", retention_days=14
        ),
    ]
    return trim_queues(queues, NOW, make_unique_path(spark, "queues"))


def operation_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every call to a copy of the operation log and read back the appended entries."""
    log = create_temp_log(spark)
    log.table.append(read_table(spark, data_dir, "operation_log"))
    appended = log.append(
        build_call_log_entries(_calls(spark, data_dir)), batch="calls"
    )
    entries = log.table.read()
    return (log.table.read_batches(["calls"]) if appended else entries.limit(0)).select(
        get_json_object("details", "$.call_id").cast("long").alias("call_id"),
        "entry_id",
        "epoch_seconds",
        "operation",
        "outcome",
        lit(entries.count()).cast("long").alias("log_entries"),
    )


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "function_calls")
