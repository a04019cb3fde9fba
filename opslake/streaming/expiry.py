"""Expires items in a live keyed table using event-time timers in Spark's state store.

Statements may arrive with a bounded delay, so the table is only final up to the watermark: the
latest arrival time minus that delay. Statements are buffered in per-key state until the watermark
passes them. Each key has one timer, set to its next buffered statement or its item's expiry,
whichever is earlier. A batch therefore only processes keys with new input or an expired timer.

Whether a statement applies depends on the previous one, so a single task applies each key's
statements in order. It holds only a few pages in memory, regardless of the backlog. Attributes pass
through as JSON strings and only the TTL is parsed, so items may have any schema.

Spark serializes rows for Python value by value and builds an output batch per key. Both are most
expensive for nested values and timestamps, so pass-through data is sent as a single JSON string.
"""

from __future__ import annotations

import heapq
import json
import math
import pickle
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    parse_json,
    struct,
    timestamp_micros,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.times import MICROS_PER_SECOND, add_seconds
from opslake.functions.variants import canonical_json, given_members
from opslake.jobs.open_items import parse_statements
from opslake.operators.items import ATTRIBUTE_TYPES, KEY
from opslake.operators.shaping import route
from opslake.sinks.tables import DeduplicatedTable, Table
from opslake.streaming import state
from opslake.streaming.job import StreamJob

_PAGE_STATEMENTS = 1000
_SORTED_AT_ONCE = 100 * _PAGE_STATEMENTS
_ITEM_SCHEMA = (
    "struct<last_write_id: bigint, names: array<string>, texts: array<string>>"
)
# Sentinel later than any timestamp. In epoch microseconds, like other event times here.
_MAX_TIME = 2**62
_INITIAL_KEY_STATE = (None, 0, -_MAX_TIME, 0, None, None, 0)
_JSON_LOSSLESS_TYPES = (BooleanType, NumericType, StringType, TimestampType)
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class ItemExpiry(StreamJob):
    """Publishes each item expiry once to ``removals``, given a feed ordered by arrival time.

    Statements identify their item by ``key`` and provide its ``attributes`` as columns of the given
    types. If ``attributes`` is None, the input uses the ``OpenItemTable`` statement format and the
    output has a VARIANT ``item`` column. The ``expires`` attribute is read as epoch seconds and is
    ignored unless numeric.

    An item expires at that time, or immediately if a statement sets a time in the past; later
    statements treat it as absent. The removal is published once the feed is more than
    ``max_delay_seconds`` past it (at millisecond precision), even if the item has no more writes.

    Statements that exceed that delay are written to ``ignored`` as ``too_late``. That table also
    receives statements older than their key's finalized position (``out_of_order``) and those
    rejected by ``parse_statements``.
    """

    settings = state.ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_seconds: int = 48 * 3600,
        key: str = KEY,
        attributes: Mapping[str, str] | None = ATTRIBUTE_TYPES,
        expires: str = "expires_at",
    ):
        if attributes is not None and expires not in attributes:
            raise ValueError(f"{expires!r} is not among the attributes")
        super().__init__(spark, folder)
        self.max_delay_seconds = max_delay_seconds
        self.key = key
        self.attributes = attributes
        self.expires = expires
        self.removals = Table(spark, f"{folder}/removals")
        self.ignored = DeduplicatedTable(spark, f"{folder}/ignored", "write_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.attributes is None:
            rows = parse_statements(stream, self.key)
            members = col("members")
            parse_error = col("problem")
        else:
            rows = stream
            members = given_members(list(self.attributes))
            parse_error = lit(None)
        is_late = col("received_at") > add_seconds("written_at", self.max_delay_seconds)
        serialized, deserialized = _build_row_serde(stream.schema, "statement")
        json_members = transform_values(
            members, lambda _name, value: canonical_json(value)
        )
        statements = rows.select(
            col(self.key).alias("key"),
            "received_at",
            serialized.alias("statement"),
            unix_micros("written_at").alias("written"),
            "write_id",
            "verb",
            when(is_late, "too_late").otherwise(parse_error).alias("reason"),
            to_json(json_members).alias("members"),
        )
        end_markers = self.spark.readStream.schema("received_at timestamp").parquet(
            f"{self._ends}/*"
        )
        feed = statements.unionByName(end_markers, allowMissingColumns=True)
        watermarked = state.with_lossless_watermark(
            feed, "received_at", self.max_delay_seconds
        )
        removal_schema = StructType.fromDDL(
            "expiry_no bigint, expired bigint, item string"
        )
        output_schema = StructType(
            [*feed.select("key", "reason", "statement").schema, *removal_schema]
        )
        grouped = watermarked.drop("received_at").groupBy("key")
        processor = _ItemExpiryProcessor(self.expires)
        result = grouped.transformWithState(
            processor, output_schema, "append", "eventTime"
        )
        return result.withColumns(
            {"statement": deserialized, "item": from_json("item", _ITEM_SCHEMA)}
        )

    def process(self, rows: DataFrame, batch: str) -> None:
        expiries, ignored = route(checkpoint(rows), isnull("reason"))
        timestamped = expiries.withColumn("expired_at", timestamp_micros("expired"))
        removals = self._as_items(timestamped, "expiry_no", "expired_at")
        run_concurrently(
            self.spark,
            lambda: self.removals.append(removals, batch),
            lambda: self.ignored.append_unseen(
                ignored.select("statement.*", "reason"), batch
            ),
        )

    def finish(self, stream: DataFrame, until: datetime) -> Self:
        """Drain a feed that has ended, and publish the remaining removals up to ``until``."""
        self.drain(stream)
        marker_time = until + timedelta(seconds=self.max_delay_seconds, milliseconds=1)
        end_marker = self.spark.range(1, numPartitions=1).select(
            lit(marker_time).alias("received_at")
        )
        end_marker.write.parquet(f"{self._ends}/{uuid.uuid4().hex}")
        return self.drain(stream)

    def items(self) -> DataFrame:
        """Return the unexpired items as of the watermark, consistent with ``removals``."""
        key_states = state.read_state(self.spark, self.folder, stateVarName="head")
        return self._as_items(
            key_states.select("key.key", "value.item").filter(isnotnull("item"))
        )

    def _as_items(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert ``key`` and ``item`` back to the format used by the input statements."""
        values = transform("item.texts", lambda text: parse_json(text))
        item = to_variant_object(map_from_arrays("item.names", values)).alias("item")
        if self.attributes is not None:
            ddl = ", ".join(
                f"`{name}` {data_type}" for name, data_type in self.attributes.items()
            )
            item = inline(array(from_json(to_json(item), ddl)))
        return rows.select(
            col("key").alias(self.key), *extra_cols, "item.last_write_id", item
        )

    @property
    def _ends(self) -> str:
        """Path of the end-of-feed markers, a second input that only advances the watermark."""
        return f"{self.folder}/ends"


class _Statement(NamedTuple):
    written: int
    write_id: int
    verb: str
    members: tuple[tuple[str, str], ...]


class _KeyState:
    """A key's finalized state: its item and its position in the statement order.

    Less than a page of pending statements is also stored inline in ``recent``, so most keys need no
    additional state store calls.
    """

    SCHEMA = f"""item {_ITEM_SCHEMA}, expiries bigint, written bigint, write_id bigint, timer bigint,
        recent binary, pages bigint"""

    def __init__(self, expires: str, stored: tuple | None):
        item, self.expiries, written, write_id, self.timer, recent, self.pages = (
            stored or _INITIAL_KEY_STATE
        )
        self._expires = expires
        self.last_write_id, self.members = (
            (item[0], dict(zip(*item[1:]))) if item else (None, None)
        )
        self.place = written, write_id
        self.recent = _unpacked(recent)

    @property
    def item(self) -> tuple | None:
        """The item as a tuple matching ``_ITEM_SCHEMA``, or None if absent."""
        if self.members is None:
            return None
        return self.last_write_id, list(self.members), list(self.members.values())

    @property
    def stored(self) -> tuple:
        """The state as a tuple matching ``SCHEMA``."""
        return (
            self.item,
            self.expiries,
            *self.place,
            self.timer,
            _packed(self.recent),
            self.pages,
        )

    @property
    def deadline(self) -> int:
        """The item's expiry time, never earlier than the last applied statement."""
        epoch_seconds = (self.members or {}).get(self._expires, "null")
        if not epoch_seconds[-1].isdigit():
            return _MAX_TIME
        return max(math.ceil(Decimal(epoch_seconds) * MICROS_PER_SECOND), self.place[0])

    def apply(self, statement: _Statement) -> None:
        """Apply the next statement in write order."""
        self.place, verb, exists = (
            statement[:2],
            statement.verb,
            self.members is not None,
        )
        if verb == "DELETE":
            self.members = None
        elif verb in ("PUT", "UPDATE" if exists else "INSERT"):
            existing = self.members if verb == "UPDATE" else {}
            self.last_write_id, self.members = statement.write_id, existing | dict(
                statement.members
            )

    def expire(self, key: object, before: int) -> Iterator[Row]:
        """Remove the item and yield a removal row if it expires earlier than ``before``."""
        if (deadline := self.deadline) < before:
            self.expiries += 1
            item_json = json.dumps(
                dict(zip(["last_write_id", "names", "texts"], self.item))
            )
            yield _build_output_row(
                key, expiry_no=self.expiries, expired=deadline, item=item_json
            )
            self.members, self.place = None, max(self.place, (deadline, -(2**63)))


class _ItemExpiryProcessor(StatefulProcessor):
    """Stores per-key state in ``head`` and a hot key's backlog as sorted pages in ``waiting``."""

    def __init__(self, expires: str):
        self._expires = expires

    def init(self, handle: StatefulProcessorHandle) -> None:
        page_key_schema = "written bigint, write_id bigint, name string"
        self._handle = handle
        self._head = handle.getValueState("head", _KeyState.SCHEMA)
        self._waiting = handle.getMapState("waiting", page_key_schema, "page binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        key_state = _KeyState(self._expires, self._head.get())
        earliest = _MAX_TIME
        # Skip end-of-feed markers, which have no statement.
        for chunk in batched((row for row in rows if row.statement), _SORTED_AT_ONCE):
            accepted = set(key_state.recent)
            for row in chunk:
                members = tuple(json.loads(row.members or "{}").items())
                statement = _Statement(row.written, row.write_id, row.verb, members)
                if row.reason or statement[:2] < key_state.place:
                    reason = row.reason or "out_of_order"
                    yield _build_output_row(
                        *key, reason=reason, statement=row.statement
                    )
                else:
                    accepted.add(statement)
            earliest = min(earliest, self._keep_waiting(key_state, accepted))
        if earliest < _MAX_TIME:
            timer = _next_timer_millis(earliest)
            self._save(
                key_state,
                timer if key_state.timer is None else min(timer, key_state.timer),
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        key_state = _KeyState(self._expires, self._head.get())
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        page_keys = (
            sorted(map(tuple, self._waiting.keys()), reverse=True)
            if key_state.pages
            else []
        )
        for statement in self._merged(page_keys, key_state.recent, before=watermark):
            # Skip duplicates, which sort immediately after the original statement.
            if statement[:2] > key_state.place:
                yield from key_state.expire(*key, before=statement.written + 1)
                key_state.apply(statement)
        yield from key_state.expire(*key, before=watermark)
        # Spark deletes the fired timer automatically.
        key_state.timer, key_state.pages = None, len(page_keys)
        next_page_time = page_keys[-1][0] if page_keys else _MAX_TIME
        due_at = min(
            self._keep_waiting(key_state, key_state.recent),
            next_page_time,
            key_state.deadline,
        )
        self._save(
            key_state, _next_timer_millis(due_at) if due_at < _MAX_TIME else None
        )

    def _merged(
        self, page_keys: list[tuple], heap: list, before: int
    ) -> Iterator[_Statement]:
        """Pop buffered statements earlier than ``before`` in order, loading pages lazily."""
        while page_keys or heap:
            page_is_next = page_keys and (not heap or page_keys[-1][:2] <= heap[0][:2])
            if (page_keys[-1] if page_is_next else heap[0])[0] >= before:
                return
            if page_is_next:
                for statement in _unpacked(self._waiting.getValue(page_keys[-1])[0]):
                    heapq.heappush(heap, statement)
                self._waiting.removeKey(page_keys.pop())
            else:
                yield heapq.heappop(heap)

    def _keep_waiting(
        self, key_state: _KeyState, statements: Iterable[_Statement]
    ) -> int:
        """Buffer full pages, keyed by their first statement, and the rest in ``key_state.recent``.

        Returns the earliest write time, or ``_MAX_TIME`` if there are no statements.
        """
        ordered = sorted(statements)
        remainder = len(ordered) % _PAGE_STATEMENTS
        key_state.recent = ordered[:remainder]
        for page in batched(ordered[remainder:], _PAGE_STATEMENTS):
            self._waiting.updateValue(
                (*page[0][:2], uuid.uuid4().hex), (_packed(page),)
            )
            key_state.pages += 1
        return ordered[0].written if ordered else _MAX_TIME

    def _save(self, key_state: _KeyState, timer: int | None) -> None:
        """Save the key's state and reschedule its timer."""
        if key_state.timer not in (None, timer):
            self._handle.deleteTimer(key_state.timer)
        if timer not in (None, key_state.timer):
            self._handle.registerTimer(timer)
        key_state.timer = timer
        self._head.update(key_state.stored)


def _build_row_serde(schema: StructType, name: str) -> tuple[Column, Column]:
    """Return expressions that serialize a row to one value and deserialize column ``name``.

    Rows are encoded as JSON keyed by field index, or as a struct if JSON could be lossy.
    """
    if not all(isinstance(field.dataType, _JSON_LOSSLESS_TYPES) for field in schema):
        return struct(*schema.names), col(name)
    indexed_schema = StructType()
    for index, field in enumerate(schema):
        indexed_schema.add(str(index), field.dataType)
    serialized = to_json(
        struct(*schema.names).cast(indexed_schema), _JSON_TIMESTAMP_OPTIONS
    )
    return serialized, from_json(name, indexed_schema, _JSON_TIMESTAMP_OPTIONS).cast(
        schema.toNullable()
    )


def _packed(statements: Iterable[_Statement]) -> bytes:
    return pickle.dumps(list(map(tuple, statements)))


def _unpacked(page: bytes | None) -> list[_Statement]:
    return [_Statement(*statement) for statement in pickle.loads(page)] if page else []


def _next_timer_millis(micros: int) -> int:
    """Return the first whole millisecond strictly after ``micros``."""
    return micros // 1000 + 1


def _build_output_row(key: object, **fields: object) -> Row:
    defaults = dict.fromkeys(["reason", "statement", "expiry_no", "expired", "item"])
    return Row(key=key, **defaults | fields)
