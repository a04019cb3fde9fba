"""Match upload grants (presigned URLs) to the uploads made while they were valid.

A filename can have many grants and uploads, so a many-to-many join is avoided. Both are sorted into
one timeline per filename, and a grant's upload count is the difference between the running counts
at its start and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from opslake.functions.payloads import as_string, with_parsed_json
from opslake.functions.text import strip
from opslake.functions.times import add_seconds
from opslake.operators.calls import grant_ttl_seconds, request_field
from opslake.operators.events import get_creation_events
from opslake.operators.ordered import next_non_null, running_sum, scan_in_order

# Timestamp ties sort as grant start, upload, grant end, making both bounds inclusive.
_OPENS, _UPLOAD, _CLOSES = 0, 1, 2


def union_grants_and_uploads(
    calls: DataFrame, events: DataFrame, bucket: str
) -> DataFrame:
    """Union grants and uploads into rows with ``filename`` and ``at``, keeping duplicates.

    Grants have a ``call_id`` and ``expires_at``; uploads have an ``event_id``. Supports both batch
    and streaming DataFrames.
    """
    requests = calls.filter(col("function_name") == "presigned_url")
    grants = with_parsed_json(requests, "request", col("payload")).select(
        "call_id",
        strip(as_string(request_field("filename"))).alias("filename"),
        col("called_at").alias("at"),
        add_seconds("called_at", grant_ttl_seconds()).alias("expires_at"),
    )
    uploads = (
        get_creation_events(events)
        .filter(col("bucket") == bucket)
        .select(
            "event_id",
            col("object_key").alias("filename"),
            col("event_time").alias("at"),
        )
    )
    return grants.dropna().unionByName(uploads.dropna(), allowMissingColumns=True)


def count_uploads(grants_and_uploads: DataFrame) -> DataFrame:
    """Return the ``uploads`` count and ``first_upload_at`` for each grant.

    Expects the deduplicated output of ``union_grants_and_uploads``.
    """
    kinds = when(col("call_id").isNull(), lit([_UPLOAD])).otherwise(
        lit([_OPENS, _CLOSES])
    )
    kind = col("kind")
    timeline = grants_and_uploads.withColumn("kind", explode(kinds)).select(
        "filename",
        when(kind == _CLOSES, col("expires_at")).otherwise(col("at")).alias("at"),
        "kind",
        "call_id",
        "event_id",
    )
    running_counts = scan_in_order(
        timeline,
        ["filename"],
        ["at", "kind", "call_id", "event_id"],
        {
            "so_far": running_sum((kind == _UPLOAD).cast("int")),
            "next_upload_at": next_non_null(when(kind == _UPLOAD, col("at"))),
        },
    )
    upload_count = F.max("so_far") - F.min("so_far")
    return (
        running_counts.filter(kind != _UPLOAD)
        .groupBy("call_id", "filename")
        .agg(
            F.max("at").alias("expires_at"),
            upload_count.alias("uploads"),
            when(upload_count > 0, F.min("next_upload_at")).alias("first_upload_at"),
        )
    )
