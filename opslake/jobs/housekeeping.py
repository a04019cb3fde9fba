"""Ingests logs into tables, and applies retention to logs and queues."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opslake import storage
from opslake.execution import checkpoint, run_concurrently
from opslake.functions.times import utc_date
from opslake.operators.logs import (
    ACCESS_LOG_FIELDS,
    API_GROUPS,
    filter_log_groups,
    parse_access_log,
)
from opslake.operators.policies import (
    LogRetention,
    is_retained,
    build_purge_report,
    summarize_retention_by_day,
)
from opslake.operators.shaping import route
from opslake.sinks.tables import DeduplicatedTable, Table

_PURGE_BATCH_FORMAT = "purge-%Y%m%dT%H%M%S-%f"


class AccessLog:
    """Tables for parsed API ``requests`` (partitioned by day) and a ``quarantine`` of bad lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.requests = DeduplicatedTable(
            spark, f"{folder}/requests", "line_id", partition_by=["request_date"]
        )
        self.quarantine = DeduplicatedTable(spark, f"{folder}/quarantine", "line_id")

    def ingest(self, lines: DataFrame) -> None:
        """Append access log lines to ``requests`` or ``quarantine``, skipping existing lines."""
        parsed = checkpoint(
            parse_access_log(filter_log_groups(lines, API_GROUPS, "api_name"))
        )
        valid, rejected = route(parsed, col("reason").isNull())
        request_date = utc_date("request_time").alias("request_date")
        fields = ["line_id", "api_name", *ACCESS_LOG_FIELDS.values(), "received_at"]
        # Rebalance to write small days as a single file and split skewed days across tasks.
        requests = self.requests.unseen(valid.select(*fields, request_date)).hint(
            "rebalance", "request_date"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.requests.append(requests),
            lambda: self.quarantine.append_unseen(
                rejected.select(*lines.columns, "reason")
            ),
        )


class RetainedLog:
    """A table of log lines, partitioned by expiry date.

    A purge rewrites the unexpired lines of the purge date as a new batch. In earlier batches,
    partitions up to and including that date are then logically deleted, so active files contain
    only retained lines. ``removable_paths`` lists the obsolete partitions for the caller to delete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, retention: LogRetention = LogRetention()
    ):
        self.spark = spark
        self.retention = retention
        self._lines = DeduplicatedTable(
            spark, f"{folder}/lines", "line_id", partition_by=["expires_on"]
        )

    def append(self, lines: DataFrame) -> None:
        """Append lines, skipping any that are already stored or expired before the last purge."""
        if purged_at := self._last_purge()[0]:
            lines = lines.filter(self.retention.expiry() >= lit(purged_at))
        with_expiry = lines.withColumn("expires_on", utc_date(self.retention.expiry()))
        self._lines.append(
            self._lines.unseen(with_expiry).hint("rebalance", "expires_on")
        )

    def purge(self, now: datetime) -> None:
        """Logically delete the lines that expired before ``now``."""
        now = now.astimezone(UTC)
        purged_at = self._last_purge()[0]
        if self._lines.exists() and (not purged_at or purged_at < now):
            needs_rewrite = (col("expires_on") == now.date()) & (
                self.retention.expiry() >= lit(now)
            )
            self._lines.append(
                self._stored().filter(needs_rewrite), now.strftime(_PURGE_BATCH_FORMAT)
            )

    def read(self) -> DataFrame:
        """Return the lines that have not been purged."""
        return self._stored().drop("expires_on")

    def removable_paths(self) -> list[str]:
        """Return the paths of purged partitions, which are no longer part of the table."""
        purged_at, old_batches, _new_batches = self._last_purge()
        return [
            f"{folder}/{name}"
            for folder in map(self._lines.folder_of, old_batches)
            for name in sorted(storage.list_folder_names(self.spark, folder))
            if "expires_on=" < name <= f"expires_on={purged_at.date()}"
        ]

    def _stored(self) -> DataFrame:
        purged_at, old_batches, new_batches = self._last_purge()
        lines = self._lines.read_batches(new_batches)
        if not purged_at:
            return lines
        unexpired = self._lines.read_batches(old_batches).filter(
            col("expires_on") > purged_at.date()
        )
        return lines.union(unexpired)

    def _last_purge(self) -> tuple[datetime | None, list[str], list[str]]:
        """Return the last purge's time, the batches before it, and the batches from it onward."""
        batches = self._lines.batches()
        purge_indices = [
            index for index, batch in enumerate(batches) if batch.startswith("purge-")
        ]
        if not purge_indices:
            return None, [], batches
        purged_at = datetime.strptime(
            batches[purge_indices[-1]], _PURGE_BATCH_FORMAT
        ).replace(tzinfo=UTC)
        return purged_at, batches[: purge_indices[-1]], batches[purge_indices[-1] :]


def purge_log(lines: DataFrame, log: RetainedLog, now: datetime) -> DataFrame:
    """Append the distinct ``lines`` to ``log``, purge it, and return a purge report per group."""
    log.append(lines)
    pre_purge_lines = log.read()
    log.purge(now)
    return build_purge_report(pre_purge_lines, log.retention, now)


@dataclass(frozen=True)
class Queue:
    """A queue's distinct ``entries``, each with an ``entered_at``, and their retention period."""

    name: str
    entries: DataFrame
    retention: timedelta


def trim_queues(queues: Sequence[Queue], now: datetime, folder: str) -> DataFrame:
    """Write each queue's unexpired entries under ``folder``; return a summary per queue and day."""
    spark = queues[0].entries.sparkSession

    def trim_queue(queue: Queue) -> DataFrame:
        retained = queue.entries.filter(
            is_retained(col("entered_at"), queue.retention, now)
        )
        Table(spark, f"{folder}/{queue.name}").replace(retained)
        daily_summary = summarize_retention_by_day(queue.entries, queue.retention, now)
        return daily_summary.select(lit(queue.name).alias("queue_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(trim_queue, queue) for queue in queues)),
    )
