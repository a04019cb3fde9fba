"""Upload operators. Versions are resolved from metadata to avoid aggregating file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from opslake.functions.conditions import first_matching_case
from opslake.functions.paths import file_name
from opslake.functions.text import lenient_utf8
from opslake.operators.joins import Lookup, semi_join
from opslake.operators.ordered import previous_non_null, next_non_null, scan_in_order
from opslake.sources.contents import join_uploads

UPLOAD_ORDER = ["uploaded_at", "file_id"]

MAX_PREVIEW_BYTES = 512
# Consumers of the metadata documents expect this exact placeholder for unreadable previews.
UNREADABLE_PREVIEW = "<non leggibile>"


def filter_by_bucket(files: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Return the rows in ``bucket`` whose object key starts with ``prefix``."""
    return files.filter(
        (col("bucket") == bucket) & col("object_key").startswith(prefix)
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each object key. Expects uploads from a single bucket."""
    return join_uploads(uploads, _latest_upload_ids(uploads), "left_semi")


def get_requested_uploads(uploads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest upload for each distinct ``object_key`` in ``requests``."""
    requested = semi_join(
        uploads.select("object_key", *UPLOAD_ORDER), requests, ["object_key"]
    )
    return join_uploads(uploads, _latest_upload_ids(requested), "left_semi")


def build_metadata_documents(uploads: DataFrame) -> DataFrame:
    """Build a metadata document for each upload, with a text preview for small files."""
    preview = coalesce(lenient_utf8(col("content")), lit(UNREADABLE_PREVIEW))
    return uploads.select(
        col("object_key").alias("blob_name"),
        "file_id",
        file_name("object_key").alias("file_name"),
        col("size_bytes").alias("file_size"),
        col("bucket").alias("container"),
        lit("BlobCreated").alias("event_type"),
        when(col("size_bytes").between(1, MAX_PREVIEW_BYTES), preview).alias(
            "content_preview"
        ),
        "uploaded_at",
    )


def plan_sync_actions(fingerprints: DataFrame) -> DataFrame:
    """Add each upload's sync ``action`` and flag the last create/replace per key as ``published``.

    ``fingerprints`` are uploads with an ``etag``, which is null if the content is unreadable.
    """
    etag = col("etag")
    prev_etag = col("etag_before")
    action = first_matching_case(
        {
            "unreadable": etag.isNull(),
            "create": prev_etag.isNull(),
            "unchanged": etag == prev_etag,
        },
        otherwise="replace",
    )
    is_write = col("action").isin("create", "replace")
    return scan_in_order(
        fingerprints,
        ["object_key"],
        UPLOAD_ORDER,
        {"etag_before": previous_non_null(etag), "action": action},
        {"sent_later": next_non_null(when(is_write, True))},
        {"published": is_write & col("sent_later").isNull()},
    ).drop("etag_before", "sent_later")


def join_uploads_as_of(
    requests: DataFrame, uploads: DataFrame, time_col: str
) -> DataFrame:
    """Add the ``file_id`` of each request's ``object_key`` as of ``time_col``, or null if none."""
    upload_rows = uploads.select(
        "object_key",
        col("uploaded_at").alias(time_col),
        lit(False).alias("_asks"),
        "file_id",
    )
    request_rows = requests.withColumn("_asks", lit(True))
    timeline = request_rows.unionByName(upload_rows, allowMissingColumns=True)
    forward_filled = scan_in_order(
        timeline,
        ["object_key"],
        [time_col, "_asks", "file_id"],
        {"_id": previous_non_null(col("file_id"))},
    )
    return forward_filled.filter("_asks").select(
        *requests.columns, col("_id").alias("file_id")
    )


def _latest_upload_ids(uploads: DataFrame) -> Lookup:
    latest_file_id = F.max(struct(*UPLOAD_ORDER))["file_id"].alias("file_id")
    return Lookup(uploads.groupBy("object_key").agg(latest_file_id).select("file_id"))
