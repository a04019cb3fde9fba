"""Copies files to a destination folder on creation events or content changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    md5,
    octet_length,
    when,
)

from opslake.execution import checkpoint
from opslake.operators.events import get_bucket_creation_events
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.shaping import route
from opslake.operators.uploads import (
    UPLOAD_ORDER,
    filter_by_bucket,
    get_requested_uploads,
    plan_sync_actions,
)
from opslake.sinks.files import write_files
from opslake.sinks.keyed import UpsertTable
from opslake.sinks.operation_log import OperationLog
from opslake.sources.contents import join_uploads


def copy_created_objects(
    events_df: DataFrame,
    files_df: DataFrame,
    destination: str,
    log: OperationLog,
    source_bucket: str = "source",
    destination_bucket: str = "destination",
) -> DataFrame:
    """Copy each creation event's object to ``destination``; log and return one row per event.

    Each object is copied only once, even if multiple events reference it.
    """
    created_df = (
        get_bucket_creation_events(events_df, source_bucket)
        .select("event_id", "object_key")
        .distinct()
    )
    sources_df = get_requested_uploads(
        filter_by_bucket(files_df, source_bucket), created_df
    ).select(
        col("object_key").alias("key"),
        octet_length("content").cast("long").alias("copied_bytes"),
        md5("content").alias("copied_md5"),
        "content",
    )
    copies_df = write_files(sources_df, destination).withColumnRenamed(
        "key", "object_key"
    )
    error = coalesce("error", when(col("copied_bytes").isNull(), "not_found"))

    def build_s3_uri(bucket: str) -> Column:
        return concat(lit(f"s3://{bucket}/"), "object_key")

    results_df = join_lookup(created_df, copies_df, ["object_key"], "left").select(
        "event_id",
        "object_key",
        when(error.isNull(), "copy_completed").otherwise("copy_failed").alias("action"),
        build_s3_uri(source_bucket).alias("source_path"),
        when(error.isNull(), build_s3_uri(destination_bucket)).alias(
            "destination_path"
        ),
        *(
            when(error.isNull(), col(name)).alias(name)
            for name in ("copied_bytes", "copied_md5")
        ),
        error.alias("error"),
    )
    log.record("copy_object", results_df.withColumn("message", _copy_message()))
    return results_df


class StaticSite:
    """A folder of published web files, with a ``manifest`` of their ETags and content types."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = f"{folder}/files"
        self.manifest = UpsertTable(spark, f"{folder}/manifest", ["object_key"])

    def sync(self, uploads_df: DataFrame) -> DataFrame:
        """Publish each key's latest content if new or changed; return each upload's sync action."""
        etags_df = uploads_df.select(
            "object_key", *UPLOAD_ORDER, "content_type", md5("content").alias("etag")
        )
        actions_df = checkpoint(plan_sync_actions(etags_df))
        pending_df = actions_df.filter(col("published"))
        if self.manifest.exists():
            pending_df = pending_df.join(
                self.manifest.read(), ["object_key", "etag"], "left_anti"
            )
        files_df = join_uploads(
            uploads_df, Lookup(pending_df.select("file_id", "etag"))
        ).select(
            col("object_key").alias("key"), "file_id", "etag", "content_type", "content"
        )
        written_df, failed_df = route(
            write_files(files_df, self.files), isnull("error")
        )
        self.manifest.merge(
            written_df.select(col("key").alias("object_key"), "etag", "content_type")
        )
        is_published = (col("published") & isnull("error")).alias("published")
        results_df = actions_df.join(
            failed_df.select("file_id", "error"), "file_id", "left"
        )
        return results_df.select(
            "file_id", "object_key", "etag", "action", is_published
        )


def _copy_message() -> Column:
    success_message = format_string(
        "copied %s to %s", "source_path", "destination_path"
    )
    failure_message = format_string("could not copy %s: %s", "source_path", "error")
    return when(col("error").isNull(), success_message).otherwise(failure_message)
