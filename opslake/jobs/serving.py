"""Serves point lookups and paginated scans from a stored keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from opslake.execution import checkpoint_with
from opslake.functions.conditions import holds
from opslake.operators.joins import join_lookup, semi_join
from opslake.operators.paging import page_by_cursor, pages_by_cursor
from opslake.operators.statements import select_where
from opslake.sinks.tables import Table


class SortedTable:
    """A table sorted by ``keys``, with one row per key.

    Each file and row group covers a key range, so point lookups and cursor scans can use Parquet
    statistics to skip unrelated data.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = Table(spark, path)

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, sorted by key."""
        self.table.replace(df.orderBy(*self.keys))

    def get(self, *key: object) -> DataFrame:
        """Return the row for ``key``, or an empty DataFrame if there is none."""
        return select_where(self.table.read(), **dict(zip(self.keys, key, strict=True)))

    def get_all(self, requests: DataFrame) -> DataFrame:
        """Left join ``requests`` to the table on its keys and add a ``found`` flag."""
        matches = semi_join(self.table.read(), requests, self.keys).withColumn(
            "found", lit(True)
        )
        results = join_lookup(requests, matches, self.keys, "left")
        return results.withColumn("found", holds(col("found")))

    def scan(self, limit: int, cursor: object = None) -> tuple[DataFrame, object]:
        """Return a page and the next cursor (None at the end). Requires a single key column."""
        if limit < 1:
            raise ValueError(f"a scan returns at least one row, not {limit}")
        (key,), df = self.keys, self.table.read()
        page, metrics = checkpoint_with(
            page_by_cursor(df, key, cursor, limit), last=F.max(key)
        )
        has_more = not df.filter(col(key) > lit(metrics["last"])).isEmpty()
        return page.orderBy(key), metrics["last"] if has_more else None

    def scan_all(self, requests: DataFrame, limit: int) -> DataFrame:
        """Scan from every request's ``cursor`` at once. See ``pages_by_cursor`` for the output."""
        (key,) = self.keys
        return pages_by_cursor(requests, self.table.read(), key, limit)
