"""Streaming jobs that apply write statements to the keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opslake.jobs.items import ItemStore
from opslake.jobs.open_items import OpenItemTable, json_statements
from opslake.operators.items import ATTRIBUTES, KEY, STATEMENT_COLUMNS
from opslake.streaming.job import StreamJob


class ItemChanges(StreamJob):
    """Applies statements to ``store``, keeping its change stream correct regardless of lateness."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ItemStore(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*STATEMENT_COLUMNS)

    def process(self, rows: DataFrame, batch: str) -> None:
        self.store.apply(rows, batch)

    def compact(self) -> None:
        self.store.history.compact()
        self.store.heads.compact()


class SchemalessItems(StreamJob):
    """Applies statements to the schemaless ``table``, which is the job's only state.

    If the stream has no ``item_json`` column, ``key`` and ``attributes`` are read from individual
    columns. New attributes can be added on restart without rewriting existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str = KEY,
        attributes: Sequence[str] = tuple(ATTRIBUTES),
    ):
        super().__init__(spark, folder)
        self.key, self.attributes = key, attributes
        self.table = OpenItemTable(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if "item_json" in stream.columns:
            return stream
        return json_statements(stream, self.key, self.attributes)

    def process(self, rows: DataFrame, batch: str) -> None:
        self.table.apply(rows, batch)

    def compact(self) -> None:
        self.table.compact()
