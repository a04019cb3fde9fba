"""Records per-batch row counts and failures of streaming queries in the operation log."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from opslake.functions.conditions import holds
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table
from opslake.streaming.job import StreamJob


class StreamLog(StreamingQueryListener):
    """Listener that logs a streaming query under one ``operation``, regardless of its sink.

    Pass the stream through ``counted``, then ``attach`` the listener to the started query. Each
    batch produces one entry with ``rows_read``, ``rows_written`` and ``rows_skipped``, even if it
    is replayed. A query failure produces an entry with its ``error``. Failed log writes are
    reported through Python's ``logging`` and retried with the next entry; the query keeps running.

    Spark notifies listeners after committing a batch, so the entry is lost if the driver crashes
    in between. ``LoggedStream`` does not have this limitation.
    """

    def __init__(self, log: OperationLog, operation: str):
        self.log = log
        self.operation = operation
        self._query: StreamingQuery | None = None
        self._unwritten: dict[str, Mapping[str, object]] = {}
        self._lock = threading.RLock()

    def counted(
        self,
        df: DataFrame,
        keep: Column | None = None,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Filter ``df`` by ``keep``, observing the read, written and skipped row counts."""
        predicate = lit(True) if keep is None else holds(keep)
        conditions = {
            "rows_read": lit(True),
            "rows_written": predicate,
            "rows_skipped": ~predicate,
        }
        metrics = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return df.observe(observation or self.operation, *metrics).filter(predicate)

    def attach(self, query: StreamingQuery) -> StreamingQuery:
        """Log the query's recent progress, listen to it until it terminates, and return it."""
        with self._lock:
            self.close()
            self._query = query
            self.log.table.spark.streams.addListener(self)
            self._note_progress(*query.recentProgress)
            if not query.isActive:
                self.close()
        return query

    def note(self, batch: str, details: Mapping[str, object]) -> None:
        """Write the log entry for a batch, unless it already exists."""
        with self._lock:
            self._unwritten[batch] = details
            self._write()

    def close(self) -> None:
        """Detach the listener and flush pending entries. Runs automatically when the query ends."""
        with self._lock:
            query, self._query = self._query, None
            if query:
                self.log.table.spark.streams.removeListener(self)
                self._note_progress(*query.recentProgress)
                if error := query.exception():
                    self._unwritten[f"{query.runId}-failure"] = {
                        "error": _get_error_message(error)
                    }
            self._write()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore query start events."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if self._follows(event.progress.runId):
            self._note_progress(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if self._follows(event.runId):
            self.close()

    def _follows(self, run_id: object) -> bool:
        query = self._query
        return query is not None and query.runId == str(run_id)

    def _note_progress(self, *progress_updates: StreamingQueryProgress) -> None:
        for progress in progress_updates:
            if counts := progress.observedMetrics.get(self.operation):
                self.note(f"{progress.id}-{progress.batchId}", counts.asDict())

    def _write(self) -> None:
        for batch, details in list(self._unwritten.items()):
            if not self.log.note(self.operation, batch, batch=batch, **details):
                return
            del self._unwritten[batch]


class LoggedStream(StreamJob):
    """Appends the stream's rows matching ``keep`` to the ``kept`` table and logs each batch.

    The entry is written before Spark commits the batch, so the logged counts match the input no
    matter when the job stops. The optional downstream job ``then`` receives the filtered rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: OperationLog,
        operation: str,
        keep: Column | None = None,
        then: StreamJob | None = None,
    ):
        super().__init__(spark, folder)
        self.keep = keep
        self.then = then
        self.kept = Table(spark, f"{folder}/kept")
        self._log = StreamLog(log, operation)

    def process(self, df: DataFrame, batch: str) -> None:
        observation = Observation()
        filtered_df = self._log.counted(df, self.keep, observation)
        if self.kept.has(batch):
            # The table skips a replayed batch, but the job may have stopped before logging it.
            # Run a no-op write to collect the counts.
            filtered_df.write.save(format="noop", mode="append")
        stored_df = self.kept.append(filtered_df, batch)
        if self.then:
            self.then.process(self.then.prepare(stored_df), batch)
        self._log.note(batch, observation.get)

    def start(
        self, stream: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        return self._log.attach(super().start(stream, interval))

    def drain(self, stream: DataFrame) -> Self:
        try:
            return super().drain(stream)
        finally:
            self._log.close()


def _get_error_message(error: Exception) -> str:
    """Return the error message without the query description that Spark appends."""
    return str(error).partition("=== Streaming Query ===")[0].strip()
