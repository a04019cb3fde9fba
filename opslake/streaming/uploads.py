"""Streaming jobs that consume file uploads with the ``stored_files`` schema."""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from opslake.execution import checkpoint, repartition_small_scan, run_concurrently
from opslake.functions.conditions import first_matching_case
from opslake.functions.paths import file_name
from opslake.jobs.people import (
    WORKBOOK_PATTERN,
    WORKBOOK_PREFIX,
    PeopleWorkbooks,
    is_workbook_name,
)
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.shaping import route
from opslake.operators.uploads import (
    UPLOAD_ORDER,
    filter_by_bucket,
    build_metadata_documents,
)
from opslake.sinks.files import write_files
from opslake.sinks.keyed import LatestTable
from opslake.sinks.tables import Table
from opslake.sources.contents import join_uploads, with_storage_location
from opslake.sources.tables import stream_table
from opslake.streaming.job import StreamJob


class WorkbookArrivals(StreamJob):
    """Converts and filters incoming people workbooks, writing the results to ``destination``.

    ``runs`` has one row per upload. If several uploads map to the same output key, the latest
    upload takes precedence, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket: str = "etl",
        pattern: str = WORKBOOK_PATTERN,
    ):
        super().__init__(spark, folder)
        self.bucket = bucket
        self.pattern = pattern
        self.destination = f"{folder}/files"
        self.runs = Table(spark, f"{folder}/runs")
        self._owners = LatestTable(spark, f"{folder}/owners", ["key"], UPLOAD_ORDER)

    def prepare(self, stream: DataFrame) -> DataFrame:
        uploads_df = filter_by_bucket(stream, self.bucket, WORKBOOK_PREFIX)
        return uploads_df.select("object_key", *UPLOAD_ORDER, "content")

    def process(self, df: DataFrame, batch: str) -> None:
        matched_df, unmatched_df = route(df, is_workbook_name(self.pattern))
        workbooks = PeopleWorkbooks(repartition_small_scan(matched_df, "file_id"))
        latest_uploads = Lookup(self._owners.winners(workbooks.claims("processed")))
        workbooks.write(latest_uploads, self.destination)

        skipped_df = unmatched_df.select(
            "file_id", "object_key", lit("not_matched").alias("outcome")
        )
        row_counts_df = workbooks.people.groupBy("file_id").agg(
            count("*").alias("kept_rows")
        )
        outcomes_df = workbooks.outcomes.join(row_counts_df, "file_id", "left")
        outcome = col("outcome")
        status_cases = {
            "succeeded": outcome == "processed",
            "skipped": outcome == "not_matched",
        }
        runs_df = outcomes_df.unionByName(skipped_df, allowMissingColumns=True).select(
            "file_id",
            "object_key",
            outcome,
            (~outcome.isin("not_matched", "unreadable")).alias("process_flag"),
            col("last_row").cast("long").alias("sheet_rows"),
            "kept_rows",
            first_matching_case(status_cases, otherwise="failed").alias("status"),
            "problem",
        )
        run_concurrently(
            self.spark,
            lambda: self.runs.append(runs_df.fillna(0), batch),
            lambda: self._owners.merge(latest_uploads.rows, batch, one_per_key=True),
        )


class BlobMetadata(StreamJob):
    """Upserts the metadata of each blob's latest upload into ``documents``."""

    def __init__(self, spark: SparkSession, folder: str, container: str = "uploads"):
        super().__init__(spark, folder)
        self.container = container
        self.documents = LatestTable(
            spark, f"{folder}/documents", ["blob_name"], UPLOAD_ORDER
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_metadata_documents(filter_by_bucket(stream, self.container))

    def process(self, df: DataFrame, batch: str) -> None:
        self.documents.merge(df.withColumn("processed_at", current_timestamp()), batch)


class BlobCopier(StreamJob):
    """Copies blobs from the ``watched`` folder into the flat ``destination`` folder.

    ``watched`` is a path like ``/container/folder``, optionally base64-encoded. ``log`` records
    each upload once its destination file exists, and ``failures`` records failed copies. An upload
    superseded by a newer one with the same name is logged but does not overwrite it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watched: str = "/source",
        destination_container: str = "destination",
    ):
        super().__init__(spark, folder)
        path = (
            watched if watched.startswith("/") else base64.b64decode(watched).decode()
        )
        self.container, _, self.prefix = f"{path.strip('/')}/".partition("/")
        self.destination_container = destination_container
        self.destination = f"{folder}/files"
        self.log = Table(spark, f"{folder}/log")
        self.failures = Table(spark, f"{folder}/failures")
        self._owners = LatestTable(spark, f"{folder}/owners", ["key"], UPLOAD_ORDER)

    def poll(
        self,
        data_dir: str,
        interval: str | None = "1 minute",
        max_files: int | None = 10,
    ) -> StreamingQuery:
        """Poll ``stored_files`` every ``interval``, reading up to ``max_files`` input files."""
        uploads_df = with_storage_location(
            stream_table(self.spark, data_dir, "stored_files", max_files)
        )
        return self.start(uploads_df, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        blobs_df = filter_by_bucket(stream, self.container, self.prefix)
        size = octet_length("content").cast("long")
        return blobs_df.withColumns(
            {"key": file_name("object_key"), "copied_bytes": size}
        )

    def process(self, df: DataFrame, batch: str) -> None:
        blobs_df = checkpoint(df.select("key", *UPLOAD_ORDER, "copied_bytes"))
        latest_uploads = Lookup(
            self._owners.winners(blobs_df.dropna().drop("copied_bytes"))
        )
        latest_files_df = join_uploads(df, latest_uploads, "left_semi").select(
            "key", "content"
        )
        write_errors_df = write_files(latest_files_df, self.destination).dropna()
        error = when(col("copied_bytes").isNull(), "unreadable").otherwise(col("error"))
        results_df = join_lookup(blobs_df, write_errors_df, ["key"], "left").withColumn(
            "error", error
        )
        copied_df, failed_df = route(
            results_df.withColumnRenamed("key", "blob_name"), col("error").isNull()
        )
        log_df = copied_df.select(
            "file_id",
            lit("BLOB_COPY").alias("operation"),
            "blob_name",
            lit(self.container).alias("source_container"),
            lit(self.destination_container).alias("destination_container"),
            col("uploaded_at").alias("operation_time"),
            lit("SUCCESS").alias("status"),
            "copied_bytes",
        )
        run_concurrently(
            self.spark,
            lambda: self.log.append(log_df, batch),
            lambda: self.failures.append(
                failed_df.select("file_id", "blob_name", "error"), batch
            ),
        )
        written_df = latest_uploads.rows.join(write_errors_df, "key", "left_anti")
        self._owners.merge(written_df, batch, one_per_key=True)

    def copies(self) -> DataFrame:
        """Return the copy log, with ``in_destination`` marking each file's current version."""
        current_df = self._owners.read().select(
            "file_id", lit(True).alias("in_destination")
        )
        return self.log.read().join(current_df, "file_id", "left").fillna(False)
