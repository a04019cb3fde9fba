"""Flatten storage events from the object, audit and blob event schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
    substring,
    to_json,
    try_variant_get,
    when,
)

from opslake.functions.conditions import first_matching_case
from opslake.functions.paths import file_name, matches_glob
from opslake.functions.payloads import as_string, with_parsed_json
from opslake.functions.text import empty_to_null, is_non_empty
from opslake.functions.times import format_iso_timestamp, periods_between
from opslake.operators.joins import join_lookup, semi_join

# Event sources and types emitted by S3 and Azure Blob Storage.
OBJECT_STORE = "aws.s3"
BLOB_STORE = "azure.storage"
OBJECT_CREATED = "Object Created"
OBJECT_DELETED = "Object Deleted"
API_CALL = "API Call"
BLOB_CREATED = "Microsoft.Storage.BlobCreated"
BLOB_DELETED = "Microsoft.Storage.BlobDeleted"

MAX_EXCERPT_LENGTH = 2048

_BLOB_SUBJECT_PATTERN = r"(?s)\A/blobServices/default/containers/([^/]*)/blobs/(.*)"


@dataclass(frozen=True)
class RetryPolicy:
    """Limits on an event's age at arrival and its number of delivery attempts."""

    max_age_seconds: int = 3600
    max_attempts: int = 3


RETRY_POLICIES = {BLOB_STORE: RetryPolicy(max_age_seconds=86_400, max_attempts=30)}


def event_time() -> Column:
    """Return the event time, falling back to ``received_at`` when it is null."""
    return coalesce("event_time", "received_at")


def is_object_event(*event_types: str) -> Column:
    """Return whether the event comes from the object store and has one of ``event_types``."""
    return (col("event_source") == OBJECT_STORE) & col("event_type").isin(*event_types)


def get_creation_events(events: DataFrame) -> DataFrame:
    """Flatten object store creation events without deduplicating redeliveries."""
    return events.filter(is_object_event(OBJECT_CREATED)).select(
        "event_id",
        col("detail.bucket.name").alias("bucket"),
        col("detail.object.key").alias("object_key"),
        coalesce("detail.object.size", lit(0)).alias("size_bytes"),
        event_time().alias("event_time"),
        "received_at",
    )


def get_bucket_creation_events(events: DataFrame, bucket: str) -> DataFrame:
    """Return the ``get_creation_events`` rows for ``bucket`` that have a non-empty object key."""
    return get_creation_events(events).filter(
        (col("bucket") == bucket) & is_non_empty(col("object_key"))
    )


def get_change_events(events: DataFrame, with_blobs: bool = False) -> DataFrame:
    """Return creations and deletions with a ``bucket`` and ``object_key``, keeping duplicates."""
    is_change = is_object_event(OBJECT_CREATED, OBJECT_DELETED)
    bucket = col("detail.bucket.name")
    key = col("detail.object.key")
    if with_blobs:
        is_blob = col("event_type").isin(BLOB_CREATED, BLOB_DELETED)
        is_change |= is_blob
        bucket = when(
            is_blob, regexp_extract("subject", _BLOB_SUBJECT_PATTERN, 1)
        ).otherwise(bucket)
        key = when(
            is_blob, regexp_extract("subject", _BLOB_SUBJECT_PATTERN, 2)
        ).otherwise(key)
    return events.filter(is_change & is_non_empty(bucket) & is_non_empty(key)).select(
        bucket.alias("bucket"),
        key.alias("object_key"),
        event_time().alias("event_time"),
        "event_id",
        col("event_type").isin(OBJECT_CREATED, BLOB_CREATED).alias("is_creation"),
        col("detail.object.size").alias("size_bytes"),
    )


def build_metadata_items(events: DataFrame) -> DataFrame:
    """Build a file metadata item per creation or deletion, with any rejection ``reason``."""
    bucket = col("detail.bucket.name")
    key = col("detail.object.key")
    reason = first_matching_case(
        {"missing_bucket": ~is_non_empty(bucket), "missing_key": ~is_non_empty(key)}
    )
    return events.filter(is_object_event(OBJECT_CREATED, OBJECT_DELETED)).select(
        bucket.alias("bucket"),
        key.alias("file_path"),
        file_name(key).alias("file_name"),
        coalesce("detail.object.size", lit(0)).alias("file_size"),
        coalesce("detail.reason", lit("ObjectCreated")).alias("event_type"),
        event_time().alias("event_time"),
        "event_id",
        "received_at",
        reason.alias("reason"),
    )


def enrich_with_metadata(creations: DataFrame, objects: DataFrame) -> DataFrame:
    """Left join object listing metadata onto creation events; ``found`` flags matched rows."""
    join_keys = ["bucket", "object_key"]
    length = col("size_bytes").alias("content_length")
    listing = objects.select(
        *join_keys, "content_type", length, "last_modified", "etag", "tags"
    )
    metadata = semi_join(listing, creations, join_keys).distinct()
    return join_lookup(creations, metadata, join_keys, "left").select(
        *creations.columns,
        col("content_length").isNotNull().alias("found"),
        *metadata.drop(*join_keys).columns,
    )


def build_blob_log_records(events: DataFrame) -> DataFrame:
    """Build a log record per blob creation, with the blob URL and truncated event data."""
    creations = events.filter(col("event_type") == BLOB_CREATED)
    data = col("data")
    urls = [data["url"], try_variant_get(data["data"], "$.url", "variant")]
    excerpt = substring(coalesce("event_data", lit("{}")), 1, MAX_EXCERPT_LENGTH)
    return with_parsed_json(creations, "data", col("event_data")).select(
        "event_id",
        "event_type",
        "subject",
        coalesce(*(empty_to_null(as_string(url)) for url in urls)).alias("blob_url"),
        excerpt.alias("data_excerpt"),
        "received_at",
    )


def find_workflow_triggers(
    events: DataFrame, bucket: str, prefix: str, pattern: str, *extra_columns: str
) -> DataFrame:
    """Return distinct object and audit events matching a bucket, key prefix and filename glob.

    ``extra_columns`` lists additional event columns to include in the result.
    """
    is_object = col("detail.object").isNotNull()

    def get_detail_field(object_field: str, audit_field: str) -> Column:
        audit_value = col(f"detail.request_parameters.{audit_field}")
        return when(is_object, col(f"detail.{object_field}")).otherwise(audit_value)

    key = get_detail_field("object.key", "key")
    triggers = events.filter(
        is_object_event(OBJECT_CREATED, API_CALL)
        & (get_detail_field("bucket.name", "bucket_name") == bucket)
        & is_non_empty(key)
        & key.startswith(prefix)
        & matches_glob(file_name(key), pattern)
    )
    return triggers.select(
        "event_id",
        when(is_object, "object").otherwise("audit").alias("event_shape"),
        key.alias("object_key"),
        file_name(key).alias("file_name"),
        *extra_columns,
    ).distinct()


def transform_input(
    events: DataFrame, paths: Mapping[str, str], template: Mapping
) -> DataFrame:
    """Return each distinct event's ``event_id`` and a JSON ``payload`` rendered from ``template``.

    ``paths`` maps placeholder names to event fields, such as ``$.detail.object.key``. The template
    may contain nested objects. A standalone ``"<name>"`` placeholder keeps the value's type; one
    inside a longer string is interpolated as text. Timestamps are formatted as ISO 8601.
    """
    values = {}
    for name, path in paths.items():
        value = col(path.removeprefix("$."))
        values[f"<{name}>"] = (
            format_iso_timestamp(value) if _is_timestamp(events, value) else value
        )

    def render(node: object) -> Column:
        if isinstance(node, Mapping):
            return struct(*(render(child).alias(name) for name, child in node.items()))
        if not isinstance(node, str):
            return lit(node)
        if node in values:
            return values[node]
        parts = [values.get(part, lit(part)) for part in re.split("(<[^<>]+>)", node)]
        return concat_ws("", *(part.cast("string") for part in parts))

    payload = to_json(render(template), {"ignoreNullFields": "false"})
    return events.select("event_id", payload.alias("payload")).distinct()


def route_deliveries(
    events: DataFrame,
    policies: Mapping[str, RetryPolicy] = RETRY_POLICIES,
    default_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Add ``age_seconds`` at arrival, the delivery ``route`` and any dead-letter ``reason``."""

    def get_dead_letter_reason(policy: RetryPolicy) -> Column:
        return first_matching_case(
            {
                "expired": col("age_seconds") > policy.max_age_seconds,
                "exhausted": col("failed_attempts") >= policy.max_attempts,
            }
        )

    reason = get_dead_letter_reason(default_policy)
    for source, policy in policies.items():
        reason = when(
            col("event_source") == source, get_dead_letter_reason(policy)
        ).otherwise(reason)
    return (
        events.withColumn("age_seconds", periods_between(event_time(), "received_at"))
        .withColumn("reason", reason)
        .withColumn(
            "route", when(col("reason").isNull(), "delivered").otherwise("dead_letter")
        )
    )


def _is_timestamp(df: DataFrame, column: Column) -> bool:
    return df.select(column).dtypes[0][1] == "timestamp"
