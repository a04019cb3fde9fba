"""Watches a filesystem folder for added or overwritten files.

Spark's file source reads each path only once and skips hidden files. This module instead lists the
folder in Spark tasks and compares the listing with a table of already processed file versions.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from opslake.execution import checkpoint, checkpoint_with, flat_map_rows
from opslake.objects import LocalObjectStore
from opslake.operators.ordered import row_number, scan_in_order
from opslake.operators.shaping import route
from opslake.sinks.keyed import AggregateTable
from opslake.sinks.tables import Table
from opslake.sources.feeds import messages
from opslake.sources.folders import fetch_uploads, scan_folder, repartition_by_size
from opslake.sources.lines import read_listed_lines
from opslake.streaming.job import StreamJob

_VERSION_COLUMNS = ["size_bytes", "last_modified"]


class FolderPoller:
    """Passes each file in ``watched`` to ``take`` whenever its size or modification time changes.

    Each poll processes the ``max_files`` oldest changes, or all of them if None. A listing is split
    into as many polls as needed, and the folder is not listed again until they complete. Failed
    files are retried in the next plan, after all files that have not been attempted yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watched: str, max_files: int | None
    ):
        self.spark = spark
        self.folder = folder
        self.watched = watched
        self.max_files = max_files
        self._plan = Table(spark, f"{folder}/plan")
        aggregates = {"taken": F.max, "failed_in": F.max}
        self._taken = AggregateTable(
            spark, f"{folder}/taken", ["object_key"], aggregates
        )

    def take(self, changes: DataFrame, batch: str) -> DataFrame:
        """Process one poll's changes and return those that succeeded. Must be idempotent."""
        raise NotImplementedError

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll once every ``interval``, until the query is stopped."""
        ticks = self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        return (
            ticks.writeStream.foreachBatch(lambda _df, _batch_id: self.poll())
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(processingTime=interval)
            .start()
        )

    def catch_up(self) -> Self:
        """Resume any interrupted plan, then process all current changes; for scheduled runs."""
        self._run(self._planned())
        self._run(self._make_plan())
        return self

    def poll(self) -> None:
        """Process the next batch of changes, if any."""
        self._run((self._planned() or self._make_plan())[:1])

    def _run(self, polls: range) -> None:
        """Run each poll, committing progress last so an interrupted poll is replayed unchanged."""
        for poll_no in polls:
            batch = f"poll-{poll_no}"
            changes = self._plan.read().filter(col("poll_no") == poll_no)
            progress = struct(
                "poll_no", struct(*_VERSION_COLUMNS).alias("version")
            ).alias("taken")
            processed = self.take(changes, batch).select("object_key", progress)
            failed_in = when(isnull("taken"), poll_no).alias("failed_in")
            attempts = changes.join(processed, "object_key", "left").select(
                *processed.columns, failed_in
            )
            self._taken.merge(attempts, batch, one_per_key=True)

    def _planned(self) -> range:
        """Return the pending poll numbers. A plan's batch name is its last poll number."""
        last_poll = max(map(int, self._plan.batches()), default=0)
        return range(self._taken.version() + 1, last_poll + 1)

    def _make_plan(self) -> range:
        listing = scan_folder(self.spark, self.watched)
        first_poll = self._taken.version() + 1
        changes = listing.withColumns(
            {"change_type": lit("added"), "failed_in": lit(0)}
        )
        if self._taken.exists():
            last_attempt_failed = col("failed_in") > coalesce("taken.poll_no", lit(0))
            changes = (
                listing.join(self._taken.read(), "object_key", "left")
                .filter(~struct(*_VERSION_COLUMNS).eqNullSafe(col("taken.version")))
                .withColumn(
                    "change_type", when(isnull("taken"), "added").otherwise("modified")
                )
                .withColumn("failed_in", when(last_attempt_failed, col("failed_in")))
            )
        offset = lit(0)
        if self.max_files is not None:
            sort_cols = ["failed_in", "last_modified", "object_key"]
            changes = scan_in_order(
                checkpoint(changes), [], sort_cols, {"place": row_number()}
            )
            offset = expr(f"int((place - 1) div {self.max_files:d})")
        plan = changes.select(
            *listing.columns, "change_type", (first_poll + offset).alias("poll_no")
        )
        plan, stats = checkpoint_with(plan, last=F.max("poll_no"))
        # Run the initial poll even if there are no files, so that all tables are created.
        if stats["last"] or first_poll == 1:
            self._plan.replace(
                plan.sortWithinPartitions("poll_no"), str(stats["last"] or first_poll)
            )
        return self._planned()


class FolderWatcher(FolderPoller):
    """Copies each added or modified file to ``destination``, streaming it to support any size.

    ``log`` has one row per change, with its ``poll_no``, ``change_type`` (added or modified) and
    the copy's size and MD5. ``failures`` has one row per failed attempt. The optional downstream
    job ``then`` receives each poll's copies as uploads to ``bucket``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watched: str,
        max_files: int | None = 10,
        then: StreamJob | None = None,
        bucket: str = "uploads",
    ):
        super().__init__(spark, folder, watched, max_files)
        self.then = then
        self.bucket = bucket
        self.destination = f"{folder}/files"
        self.log = Table(spark, f"{folder}/log")
        self.failures = Table(spark, f"{folder}/failures")

    def take(self, changes: DataFrame, batch: str) -> DataFrame:
        copies, failures = route(checkpoint(self._copied(changes)), isnull("error"))
        self.failures.append(failures, batch)
        logged = self.log.append(copies.drop("error"), batch)
        if self.then:
            uploads = fetch_uploads(logged, self.destination)
            self.then.process(
                self.then.prepare(uploads.withColumn("bucket", lit(self.bucket))), batch
            )
        return logged

    def _copied(self, changes: DataFrame) -> DataFrame:
        source, target = (
            LocalObjectStore(self.spark, path)
            for path in (self.watched, self.destination)
        )

        def copy_file(key: str) -> Iterator[tuple]:
            content = source.try_open(key)
            if error := "unreadable" if content is None else target.put(key, content):
                yield key, None, None, error
                return
            with io.BufferedReader(target.open(key)) as reader:
                digest = hashlib.file_digest(reader, "md5").hexdigest()
                yield key, reader.tell(), digest, None

        schema = (
            "object_key string, content_bytes bigint, content_md5 string, error string"
        )
        return flat_map_rows(
            repartition_by_size(changes), ["object_key"], copy_file, schema
        )


class FolderFeed(FolderPoller):
    """Passes the lines of each added or modified file to ``job``, as ``read_text_lines`` would."""

    def __init__(self, job: StreamJob, watched: str, max_files: int | None = None):
        super().__init__(job.spark, f"{job.folder}/feed", watched, max_files)
        self.job = job

    def take(self, changes: DataFrame, batch: str) -> DataFrame:
        source = LocalObjectStore(self.spark, self.watched)

        def filter_readable(key: str) -> Iterator[tuple]:
            if (content := source.try_open(key)) is not None:
                content.close()
                yield (key,)

        files = checkpoint(
            flat_map_rows(changes, ["object_key"], filter_readable, "object_key string")
        )
        self.job.process(
            self.job.prepare(messages(read_listed_lines(files, self.watched))), batch
        )
        return files
