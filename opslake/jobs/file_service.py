"""End-to-end file service, plus validation of upload and transfer requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from opslake.execution import checkpoint, run_concurrently
from opslake.jobs.archives import extract_archives
from opslake.jobs.inventory import Inventory
from opslake.operators.archives import zip_files
from opslake.operators.calls import validate_transfer_requests, check_upload_requests
from opslake.operators.listing import name_contains
from opslake.operators.shaping import route
from opslake.operators.uploads import get_latest_uploads
from opslake.sinks.files import write_files
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table


class FileService:
    """A file store under ``folder``, with an inventory and an operation log."""

    def __init__(self, spark: SparkSession, folder: str, bucket: str = "files"):
        self.bucket = bucket
        self.store = f"{folder}/store"
        self.log = OperationLog(spark, f"{folder}/log")
        self.inventory = Inventory(spark, f"{folder}/inventory", self.log)
        self.refused_archives = Table(spark, f"{folder}/refused_archives")

    def upload(self, uploads_df: DataFrame) -> None:
        """Store the latest upload for each key if it is readable, then extract any archives."""
        latest_df = get_latest_uploads(uploads_df).filter(col("content").isNotNull())
        write_results_df = write_files(
            latest_df.select(col("object_key").alias("key"), "content"), self.store
        )
        totals_df = write_results_df.agg(
            count("*").alias("count"), count("error").alias("unwritten")
        )
        members_df, _ = run_concurrently(
            uploads_df.sparkSession,
            lambda: extract_archives(
                zip_files(latest_df), self.store, self.refused_archives
            ),
            lambda: self.log.record("upload", totals_df),
        )
        skipped_count = count_if(col("outcome") == "skipped").alias("skipped")
        self.log.record(
            "extract_zip",
            members_df.agg(count("output_key").alias("count"), skipped_count),
        )

    def scan(self, scan_date: date) -> None:
        """Refresh the inventory from the store's current contents."""
        self.inventory.scan(self.store, self.bucket, scan_date)

    def search(self, term: str) -> DataFrame:
        """Return the inventory entries whose key contains ``term``, with inventory-wide totals."""
        entries_df = self.inventory.read()
        is_match = name_contains("file_key", term)
        file_count, total_bytes, match_count = entries_df.agg(
            count("*"), F.sum("size_bytes"), count_if(is_match)
        ).first()
        self.log.note("search_files", search_name=term, count=match_count)
        return entries_df.filter(is_match).select(
            "file_key",
            "size_bytes",
            lit(file_count).cast("long").alias("files_scanned"),
            lit(total_bytes).cast("long").alias("bytes_scanned"),
        )


def validate_upload_requests(
    calls_df: DataFrame, log: OperationLog, quarantine: Table
) -> DataFrame:
    """Validate upload requests, logging accepted ones and quarantining the rest with a reason."""
    validated_df = checkpoint(check_upload_requests(calls_df))
    accepted_df, rejected_df = route(validated_df, col("outcome") == "accepted")
    reason = col("outcome").alias("reason")
    run_concurrently(
        calls_df.sparkSession,
        lambda: log.record(
            "presigned_url", accepted_df.select("call_id", "filename", "expires_in")
        ),
        lambda: quarantine.replace(rejected_df.select("call_id", "payload", reason)),
    )
    return validated_df.drop("payload")


def prepare_transfers(
    calls_df: DataFrame, uploads_df: DataFrame, manifest: Table
) -> DataFrame:
    """Validate transfer requests and write the ready ones to the manifest. No files are sent."""
    validated_df = checkpoint(validate_transfer_requests(calls_df, uploads_df))
    manifest.replace(
        validated_df.filter(col("outcome") == "ready").drop("outcome", "missing_fields")
    )
    return validated_df
