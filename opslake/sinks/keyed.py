"""Merge-on-read tables with one row per key, where merge cost depends only on batch size.

A merge appends its rows, and readers reduce them to one row per key with a ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64

from opslake.operators.joins import semi_join
from opslake.operators.keys import latest_by_key
from opslake.sinks.tables import Table

RowFilter = Callable[[DataFrame], DataFrame]

_SHARD_COLUMN = "table-shard"


class KeyedTable(Table):
    """Base class for keyed tables. Subclasses implement ``fold`` to combine rows with the same key.

    ``time``, if given, must be one of the ``keys``. If ``shards`` is set, the table is
    hash-partitioned on its first key. The shard count must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str | None = None,
        partition_by: Sequence[str] = (),
        shards: int | None = None,
    ):
        super().__init__(spark, path, partition_by, time)
        self.keys = list(keys)
        self.shards = shards
        if shards:
            self._own_partitions[_SHARD_COLUMN] = pmod(xxhash64(keys[0]), lit(shards))

    def fold(self, rows: DataFrame) -> DataFrame:
        """Reduce ``rows`` to one row per key. Implementations must be associative."""
        raise NotImplementedError

    def read(
        self,
        since: int | None = None,
        until: int | None = None,
        restrict: RowFilter | None = None,
        shards_of: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, applying the ``restrict`` key filter before any shuffle.

        If ``shards_of`` is given, only the shards containing its keys are read.
        """
        active_commits = self._live()
        conditions = self._between(since, until)
        if self.shards and shards_of is not None:
            (shard_ids,) = shards_of.agg(
                collect_set(self._own_partitions[_SHARD_COLUMN])
            ).first()
            conditions.append(col(_SHARD_COLUMN).isin(shard_ids))
        rows = self._load(active_commits, *conditions)
        if restrict:
            rows = restrict(rows)
        return rows if len(active_commits) == 1 else self.fold(rows)

    def read_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``lookup_keys``."""
        return self.read(
            restrict=lambda rows: semi_join(rows, lookup_keys, self.keys),
            shards_of=lookup_keys,
        )

    def merge(
        self, rows: DataFrame, batch: str = "", one_per_key: bool = False
    ) -> DataFrame:
        """Merge ``rows`` once per ``batch``. Set ``one_per_key`` to skip ``fold`` if keys are unique."""
        return self.append(
            self._by_shard(rows if one_per_key else self.fold(rows)), batch
        )

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return self._by_shard(self.fold(rows))

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        """Rebalance by shard, so small shards get one file and large ones are split across tasks."""
        if not self.shards:
            return rows
        return rows.withColumns(self._own_partitions).hint(
            "rebalance", col(_SHARD_COLUMN)
        )


class LatestTable(KeyedTable):
    """Keeps the row with the greatest ``order`` per key, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        partition_by: Sequence[str] = (),
        shards: int | None = None,
    ):
        super().__init__(spark, path, keys, partition_by=partition_by, shards=shards)
        self.order = list(order)

    def fold(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, self.order)

    def winners(self, rows: DataFrame) -> DataFrame:
        """Return the input rows that would become current after a merge."""
        latest_rows = self.fold(rows)
        if not self.exists():
            return latest_rows
        sort_key = struct(*self.order)
        existing = self.read_matching(rows).select(
            *self.keys, sort_key.alias("_stored")
        )
        is_newer = col("_stored").isNull() | (sort_key > col("_stored"))
        return (
            latest_rows.join(existing, self.keys, "left")
            .filter(is_newer)
            .select(*rows.columns)
        )


class UpsertTable(KeyedTable):
    """Keeps the most recently merged row per key, for results updated by late-arriving data."""

    def fold(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, ["_revision"])

    def read(
        self,
        since: int | None = None,
        until: int | None = None,
        restrict: RowFilter | None = None,
        shards_of: DataFrame | None = None,
    ) -> DataFrame:
        return super().read(since, until, restrict, shards_of).drop("_revision")

    def merge(
        self, rows: DataFrame, batch: str = "", one_per_key: bool = True
    ) -> DataFrame:
        versioned_rows = rows.withColumn("_revision", lit(self.version()).cast("long"))
        return super().merge(versioned_rows, batch, one_per_key).drop("_revision")


class AggregateTable(KeyedTable):
    """Accumulates partial aggregates per key; ``aggregations`` maps a column to sum, min or max."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
        time: str | None = None,
    ):
        super().__init__(spark, path, keys, time)
        self.totals = dict(aggregations)

    def fold(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.totals.items()
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs)
