"""Routes a stream of storage events using a table of nested patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators.patterns import PatternTable, build_event_documents
from opslake.sinks.tables import DeduplicatedTable, Table
from opslake.streaming.job import StreamJob, TableSource, current


class PatternRouter(StreamJob):
    """Routes events by the rules active on arrival, dropping duplicates however late they arrive.

    ``deliveries`` pairs each rule's columns with every ``event_id`` it matched, ``events`` stores
    the deduplicated events, and ``malformed`` lists the active rules that can never match.
    File-based rules are recompiled only when their input files change.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: TableSource):
        super().__init__(spark, folder)
        self.events = DeduplicatedTable(spark, f"{folder}/events", "event_id")
        self.deliveries = Table(spark, f"{folder}/deliveries")
        self.malformed = Table(spark, f"{folder}/malformed")
        self._rules = rules
        self._patterns: PatternTable | None = None
        self._compiled_from: object = None

    def process(self, df: DataFrame, batch: str) -> None:
        documents_df = build_event_documents(self.events.append_unseen(df, batch))
        self.deliveries.append(self._in_force().match(documents_df, "event_id"), batch)

    def _in_force(self) -> PatternTable:
        rules_df = current(self._rules)
        cache_key = set(rules_df.inputFiles()) or rules_df
        if cache_key != self._compiled_from:
            self._patterns = PatternTable(rules_df)
            self.malformed.replace(self._patterns.malformed)
            self._compiled_from = cache_key
        return self._patterns
