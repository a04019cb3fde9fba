"""Reconstruct a keyed item table from its log of write statements.

PUT upserts a whole item, INSERT creates it only if it is absent, UPDATE sets its non-null
attributes only if it exists, and DELETE removes it. Replay needs no per-key loop: an item exists
if and only if its last non-UPDATE statement was a PUT or an INSERT, and each attribute holds the
last value written to it. Both are running aggregates, so a key's history may be of any
length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from opslake.functions.conditions import first_matching_case, holds
from opslake.functions.payloads import to_json_object
from opslake.functions.text import number_text
from opslake.operators.keys import top_by_key
from opslake.operators.ordered import (
    previous_non_null,
    row_number,
    running_max,
    running_sum,
    scan_in_order,
)

KEY = "user_id"
ATTRIBUTE_TYPES = {
    "email": "string",
    "account_status": "string",
    "created_at": "bigint",
    "expires_at": "bigint",
    "credit": "decimal(12,2)",
}
ATTRIBUTES = list(ATTRIBUTE_TYPES)
WRITE_ORDER = ["written_at", "write_id"]
STATEMENT_COLUMNS = [KEY, *WRITE_ORDER, "verb", *ATTRIBUTES]

# Item images included in each change stream view type.
CHANGE_VIEWS = {
    "KEYS_ONLY": [],
    "NEW_IMAGE": ["new_image"],
    "OLD_IMAGE": ["old_image"],
    "NEW_AND_OLD_IMAGES": ["old_image", "new_image"],
}

_STATE_COLUMNS = [*ATTRIBUTES, "last_write_id"]


@dataclass(frozen=True)
class SecondaryIndex:
    """A secondary index partitioned by ``hash_key`` and sorted by ``range_key`` and the table key.

    ``include`` lists the projected non-key attributes: None for all, empty for keys only. An index
    whose ``hash_key`` is the table key is a local secondary index.
    """

    name: str
    hash_key: str
    range_key: str | None = None
    include: Sequence[str] | None = None

    @property
    def order(self) -> list[str]:
        """The sort columns within a hash key."""
        return [self.range_key, KEY] if self.range_key else [KEY]


def replay_writes(writes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Replay the writes up to ``as_of`` and return the resulting items with ``last_write_id``."""
    if as_of is not None:
        writes = writes.filter(col("written_at") <= lit(as_of))
    items = (
        _get_applied_writes(writes)
        .groupBy(KEY)
        .agg(_final_state(lit(True)).alias("item"))
    )
    return items.filter(col("item").isNotNull()).select(KEY, "item.*")


def diff_restore_point(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each item's state at ``as_of`` and the ``difference`` that a restore would make."""
    states = (
        _get_applied_writes(writes)
        .groupBy(KEY)
        .agg(
            _final_state(col("written_at") <= lit(as_of)).alias("restored"),
            _final_state(lit(True)).alias("current"),
        )
    )
    restored = col("restored")
    current = col("current")
    difference = first_matching_case(
        {
            "brought_back": current.isNull(),
            "dropped": restored.isNull(),
            "same": _to_item_image(restored) == _to_item_image(current),
        },
        otherwise="reverted",
    )
    return states.filter(restored.isNotNull() | current.isNotNull()).select(
        KEY,
        difference.alias("difference"),
        *(restored[name].alias(name) for name in ATTRIBUTES),
    )


def trace_statements(
    statements: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Deduplicate ``statements`` and annotate each with its effect.

    Adds the ``applied`` flag, the item state ``before`` and ``after``, an ``event_name`` if the
    item changed, and ``sequence_no``, the key's running change count. ``initial_state`` provides
    the ``item`` and ``sequence_no`` of keys with prior history.
    """
    null_sequence_no = lit(None).cast("long")
    writes = statements.distinct().withColumns(
        {"last_write_id": col("write_id"), "earlier": null_sequence_no}
    )
    if initial_state is not None:
        # Seed the initial state as statements with a null timestamp, so that they sort first.
        verb = when(col("item").isNull(), "DELETE").otherwise("PUT").alias("verb")
        seed_rows = initial_state.select(
            KEY, verb, "item.*", col("sequence_no").alias("earlier")
        )
        writes = writes.unionByName(seed_rows, allowMissingColumns=True)

    def get_old_value(name: str) -> Column:
        return col(f"old_{name}.{name}")

    def get_new_value(name: str) -> Column:
        return (
            when(_sets_attribute(name), col(name))
            .otherwise(get_old_value(name))
            .alias(name)
        )

    before = col("before")
    after = col("after")
    verb = col("verb")
    exists_after = when(verb == "UPDATE", col("existed")).otherwise(verb != "DELETE")
    event_name = when(
        ~_to_item_image(before).eqNullSafe(_to_item_image(after)),
        first_matching_case(
            {"INSERT": before.isNull(), "REMOVE": after.isNull()}, "MODIFY"
        ),
    )
    change_count = coalesce("earlier", col("event_name").isNotNull().cast("long"))
    traced = scan_in_order(
        writes,
        [KEY],
        WRITE_ORDER,
        build_condition_step(),
        {
            f"old_{name}": previous_non_null(when(_sets_attribute(name), struct(name)))
            for name in _STATE_COLUMNS
        },
        {
            "before": when(col("existed"), struct(*map(get_old_value, _STATE_COLUMNS))),
            "after": when(exists_after, struct(*map(get_new_value, _STATE_COLUMNS))),
        },
        {"event_name": event_name},
        {"sequence_no": running_sum(change_count)},
        sample_from=statements,
    )
    return traced.filter(col("write_id").isNotNull()).select(
        *STATEMENT_COLUMNS, "applied", "before", "after", "event_name", "sequence_no"
    )


def build_change_records(
    traced: DataFrame, view_type: str = "NEW_AND_OLD_IMAGES"
) -> DataFrame:
    """Build change records from ``trace_statements`` output, with the images for ``view_type``."""
    images = {
        "old_image": _to_item_image(col("before")),
        "new_image": _to_item_image(col("after")),
    }
    changes = traced.filter(col("event_name").isNotNull()).withColumns(images)
    return changes.select(
        KEY,
        "sequence_no",
        "write_id",
        "written_at",
        "event_name",
        *CHANGE_VIEWS[view_type],
    )


def to_typed_json(items: DataFrame) -> Column:
    """Serialize each row as ``{"Item": {name: {type: text}}}``, typed N for numbers, else S."""
    attributes = []
    for field in items.schema:
        value = col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        typed_value = (
            number_text(value).alias("N")
            if is_numeric
            else value.cast("string").alias("S")
        )
        attributes.append(
            when(value.isNotNull(), struct(typed_value)).alias(field.name)
        )
    return to_json_object(Item=struct(*attributes))


def with_expiry(items: DataFrame, now: datetime) -> DataFrame:
    """Add ``expired`` and ``seconds_left``; ``expires_at`` is epoch seconds, or null for no TTL."""
    now_seconds = int(now.timestamp())
    expires_at = col("expires_at")
    return items.withColumns(
        {
            "expired": holds(expires_at <= now_seconds),
            "seconds_left": when(expires_at > now_seconds, expires_at - now_seconds),
        }
    )


def build_index(items: DataFrame, index: SecondaryIndex) -> DataFrame:
    """Project the items with non-null index keys and add their ``position`` per hash key."""
    entries = _project_index_entries(items, index)
    return scan_in_order(
        entries, [index.hash_key], index.order, {"position": row_number()}
    )


def query_index(items: DataFrame, index: SecondaryIndex, limit: int) -> DataFrame:
    """Return the top ``limit`` items per hash key of ``index``, by descending range key."""
    order_by = [desc(name) for name in index.order]
    return top_by_key(
        _project_index_entries(items, index), [index.hash_key], order_by, limit
    )


def merge_replicas(writes: DataFrame) -> DataFrame:
    """Resolve each key by last-writer-wins and count the writes that were stale on arrival."""
    version = struct(*WRITE_ORDER)
    projected = writes.select(
        KEY, *WRITE_ORDER, "received_at", "verb", "replica_region"
    )
    arrivals = scan_in_order(
        projected.distinct(),
        [KEY],
        ["received_at", "write_id"],
        {"best_so_far": running_max(version)},
        sample_from=projected,
    )
    by_region = arrivals.groupBy(KEY, "replica_region").agg(
        F.max(struct(*WRITE_ORDER, "verb", "replica_region")).alias("winner"),
        count("*").alias("writes"),
        count_if(version < col("best_so_far")).alias("stale_writes"),
    )
    latest_write = F.max("winner")
    return by_region.groupBy(KEY).agg(
        *(
            latest_write[name].alias(name)
            for name in ("write_id", "verb", "replica_region", "written_at")
        ),
        F.sum("writes").alias("writes"),
        count("*").alias("regions"),
        F.sum("stale_writes").alias("stale_writes"),
    )


def build_condition_step() -> dict:
    """Build the scan step that flags if the item ``existed`` and the statement is ``applied``."""
    verb = col("verb")
    existed = holds(col("existed"))
    return {
        "existed": previous_non_null(when(verb != "UPDATE", verb != "DELETE")),
        "applied": when(existed, verb != "INSERT").otherwise(verb != "UPDATE"),
    }


def _project_index_entries(items: DataFrame, index: SecondaryIndex) -> DataFrame:
    keys = [index.hash_key, *index.order]
    projection = items.columns if index.include is None else [*keys, *index.include]
    return items.select(*(name for name in items.columns if name in projection)).dropna(
        subset=keys
    )


def _sets_attribute(name: str) -> Column:
    """Return whether a statement sets the attribute; non-UPDATEs set omitted attributes to null."""
    return col("applied") & ((col("verb") != "UPDATE") | col(name).isNotNull())


def _get_applied_writes(writes: DataFrame) -> DataFrame:
    statements = writes.select(*STATEMENT_COLUMNS)
    evaluated = scan_in_order(
        statements.distinct(),
        [KEY],
        WRITE_ORDER,
        build_condition_step(),
        sample_from=statements,
    )
    return evaluated.filter(col("applied")).withColumn("last_write_id", col("write_id"))


def _final_state(condition: Column) -> Column:
    """Aggregate the applied statements matching ``condition`` into an item, or null if absent."""

    def get_last_value(name: str) -> Column:
        return max_by(
            name, when(condition & _sets_attribute(name), struct(*WRITE_ORDER))
        ).alias(name)

    return when(
        get_last_value("verb") != "DELETE", struct(*map(get_last_value, _STATE_COLUMNS))
    )


def _to_item_image(state: Column) -> Column:
    return state.dropFields("last_write_id")
