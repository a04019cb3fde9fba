"""Read raw feeds into the standard table schemas, so that every job can run on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_replace, when

from opslake.functions.conditions import first_matching_case
from opslake.functions.payloads import with_parsed_json
from opslake.operators.events import API_CALL, BLOB_STORE
from opslake.operators.shaping import route
from opslake.sources.lines import read_lines

# JSON notification fields for both stores; the last four belong to blob events.
_NOTIFICATION_SCHEMA = """struct<
    id: string, source: string, `detail-type`: string, time: string,
    detail: struct<
        bucket: struct<name: string>, object: struct<key: string, size: bigint>, reason: string,
        requestParameters: struct<bucketName: string, key: string>>,
    eventType: string, eventTime: string, subject: string, data: string>"""
_DETAIL_SCHEMA = """struct<
    bucket: struct<name: string>, object: struct<key: string, size: bigint>, reason: string,
    request_parameters: struct<bucket_name: string, key: string>>"""


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as ``messages``. Use ``FolderFeed`` for incremental reads."""
    return messages(read_lines(spark, folder))


def messages(lines_df: DataFrame) -> DataFrame:
    """Convert ``read_lines`` rows to ``message``, using the file's mtime as ``received_at``."""
    message = regexp_replace("value", r"\r?\n\z", "").alias("message")
    received_at = col("last_modified").alias("received_at")
    return lines_df.filter(col("value") != "").select(message, received_at)


def parse_notifications(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse JSON from ``read_text_lines`` into ``storage_events`` and rejects with a reason."""
    event = col("event")
    is_audit = event["detail"]["requestParameters"].isNotNull()
    event_type = coalesce(
        when(is_audit, API_CALL), event["detail-type"], event["eventType"]
    )
    parsed_df = with_parsed_json(
        lines_df, "event", col("message"), _NOTIFICATION_SCHEMA
    )
    reason = first_matching_case(
        {
            "bad_json": event.isNull(),
            "no_id": event["id"].isNull(),
            "no_type": event_type.isNull(),
        }
    )
    valid_df, rejected_df = route(
        parsed_df.withColumn("reason", reason), isnull("reason")
    )
    events_df = valid_df.select(
        event["id"].alias("event_id"),
        coalesce(event["source"], lit(BLOB_STORE)).alias("event_source"),
        event_type.alias("event_type"),
        coalesce(event["time"], event["eventTime"])
        .try_cast("timestamp")
        .alias("event_time"),
        "received_at",
        lit(0).alias("failed_attempts"),
        event["detail"].cast(_DETAIL_SCHEMA).alias("detail"),
        event["subject"].alias("subject"),
        event["data"].alias("event_data"),
    )
    return events_df, rejected_df.drop("event")
