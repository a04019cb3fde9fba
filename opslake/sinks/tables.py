"""Directory-based tables with atomic, idempotent writes.

Spark writes each batch to its own partition, which is committed once a marker named after the batch
exists. A replayed batch is therefore skipped, no matter how late it arrives. This module never
deletes data: ``obsolete_paths`` lists the paths that the table owner can clean up.

A plain table supports concurrent appends. All other writes require a single writer.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    to_json,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import StructType

from opslake import storage
from opslake.functions.conditions import all_of
from opslake.functions.times import SECONDS_PER_DAY, timestamp_literal
from opslake.operators.joins import Lookup

# Internal partition column names are not valid identifiers, to avoid collisions with user columns.
_WEEK_COLUMN = "table-week"
_UNNAMED_PREFIX = "unnamed-"


class TableNotFound(LookupError):
    """Raised when reading a table that does not exist."""


class _CommitMarker(NamedTuple):
    number: int
    batch: str
    folder: str
    replaces: bool
    schema: str


class Table:
    """A table that supports append and overwrite, created by its first write.

    If ``time`` names a timestamp column, the table is also partitioned by that column's week.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        time: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.time = time
        self.file_format = file_format
        self._own_partitions = (
            {_WEEK_COLUMN: _get_week_partition(col(time))} if time else {}
        )
        self._markers: dict[str, _CommitMarker] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._markers or self.version())

    def version(self) -> int:
        """Return the number of committed writes."""
        return len(self._names())

    def has(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return storage.exists(self.spark, self._marker_path(batch))

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return sorted(self._names(), key=self._marker)

    def folder_of(self, batch: str) -> str:
        """Return the path of a batch's data folder."""
        return f"{self.path}/{self._marker(batch).folder}"

    def read(self, since: int | None = None, until: int | None = None) -> DataFrame:
        """Read a snapshot of the committed rows, optionally filtered to a ``time`` range.

        The bounds are inclusive and in epoch microseconds. Later writes do not change the result.
        """
        return self._load(self._live(), *self._between(since, until))

    def read_batches(self, batches: Sequence[str]) -> DataFrame:
        """Read the rows written by the given batches."""
        requested = set(batches)
        return self._load([batch for batch in self.batches() if batch in requested])

    def append(self, df: DataFrame, batch: str = "") -> DataFrame:
        """Append ``df`` unless ``batch`` is already committed, and return its stored rows."""
        return self._write(df, batch, replaces=False)

    def replace(self, df: DataFrame, batch: str = "") -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the stored rows."""
        return self._write(df, batch, replaces=True)

    def compact(self) -> None:
        """Rewrite all batches as one, so that readers have fewer files to open."""
        if len(self._live()) > 1:
            self.replace(self._compacted(self._load(self._live())))

    def obsolete_paths(self) -> list[str]:
        """List overwritten batch folders, excluding the last named batch, which may be replayed.

        Commit markers are retained, so a batch is still recognized after its folder is deleted.
        """
        named_batches = [
            batch for batch in self.batches() if not batch.startswith(_UNNAMED_PREFIX)
        ]
        retained = {*self._live(), *named_batches[-1:]}
        paths = [
            self.folder_of(batch) for batch in self.batches() if batch not in retained
        ]
        return [path for path in paths if storage.exists(self.spark, path)]

    def _write(self, df: DataFrame, batch: str, replaces: bool) -> DataFrame:
        if not re.fullmatch(r"[\w-]*", batch, re.ASCII):
            raise ValueError(
                f"a batch name holds only letters, digits, '_' and '-': {batch!r}"
            )
        attempt_id = uuid.uuid4().hex
        batch = batch or _UNNAMED_PREFIX + attempt_id
        if not self.has(batch):
            version = self.version() + 1
            df = df.withColumns(self._own_partitions)
            folder = f"table-batch={version}_{attempt_id[:12]}"
            writer = df.write.partitionBy(*self.partition_by, *self._own_partitions)
            writer.save(f"{self.path}/{folder}", self.file_format)
            marker = _CommitMarker(version, batch, folder, replaces, df.schema.json())
            storage.write_marker(
                self.spark, self._marker_path(batch), json.dumps(marker._asdict())
            )
            self._markers[batch] = marker
        elif not storage.exists(self.spark, self.folder_of(batch)):
            return self._load(self._live()).limit(0)
        return self._load([batch])

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _names(self) -> list[str]:
        names = storage.list_folder_names(self.spark, f"{self.path}/_batches")
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def _marker_path(self, batch: str) -> str:
        return f"{self.path}/_batches/{batch}.json"

    def _marker(self, batch: str) -> _CommitMarker:
        if batch not in self._markers:
            marker_json = storage.read_text(self.spark, self._marker_path(batch))
            self._markers[batch] = _CommitMarker(**json.loads(marker_json))
        return self._markers[batch]

    def _live(self) -> list[str]:
        batches = self.batches()
        overwrite_indices = [
            i for i, batch in enumerate(batches) if self._marker(batch).replaces
        ]
        return batches[max(overwrite_indices, default=0) :]

    def _between(self, since: int | None, until: int | None) -> list[Column]:
        predicates = []
        if since is not None:
            predicates += [
                col(self.time) >= timestamp_literal(since),
                col(_WEEK_COLUMN) >= _get_week_partition(timestamp_literal(since)),
            ]
        if until is not None:
            predicates += [
                col(self.time) <= timestamp_literal(until),
                col(_WEEK_COLUMN) <= _get_week_partition(timestamp_literal(until)),
            ]
        return predicates

    def _load(self, batches: Sequence[str], *predicates: Column) -> DataFrame:
        if not batches:
            raise TableNotFound(self.path)
        schema = StructType.fromJson(json.loads(self._marker(batches[-1]).schema))
        folders = [self.folder_of(batch) for batch in batches]
        df = self.spark.read.load(folders, self.file_format, schema, basePath=self.path)
        columns = [name for name in schema.names if not name.startswith("table-")]
        return (df.filter(all_of(predicates)) if predicates else df).select(*columns)


class DeduplicatedTable(Table):
    """An append-only table that deduplicates redelivered rows by ``key``.

    Duplicates are identical rows, so they share the same ``time``. Only the week partitions present
    in the input are scanned, which handles arbitrarily late duplicates without keeping state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        time: str = "received_at",
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, time)
        self.key = key

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` whose key is not yet in the table."""
        if not self.exists():
            return df.distinct()
        epoch_micros = unix_micros(self.time)
        incoming = Lookup(
            df.select(self.key, self.time).distinct(),
            since=F.min(epoch_micros),
            until=F.max(epoch_micros),
            weeks=to_json(collect_set(self._own_partitions[_WEEK_COLUMN])),
        )
        if incoming.is_empty:
            return df
        since, until, weeks = (
            incoming.figures[name] for name in ("since", "until", "weeks")
        )
        partition_filter = col(_WEEK_COLUMN).isin(json.loads(weeks))
        candidates_df = self._load(
            self._live(), partition_filter, *self._between(since, until)
        )
        existing_keys_df = incoming.onto(
            candidates_df.select(self.key), [self.key], "left_semi"
        )
        return (
            df.distinct()
            .join(existing_keys_df, self.key, "left_anti")
            .select(*df.columns)
        )

    def append_unseen(self, df: DataFrame, batch: str = "") -> DataFrame:
        """Append the ``unseen`` rows and return them as stored, even if ``batch`` is replayed."""
        return self.append(self.unseen(df), batch)


def _get_week_partition(time: Column) -> Column:
    return floor(unix_seconds(time) / (7 * SECONDS_PER_DAY))
