"""Queries over the write log of the users key-value table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opslake.execution import checkpoint
from opslake.functions.times import parse_utc
from opslake.jobs.items import (
    ItemStore,
    expire_items,
    export_items,
    refresh_snapshot,
    restore_items,
    write_indexes,
)
from opslake.jobs.serving import SortedTable
from opslake.jobs.statements import Statement, run_statements
from opslake.operators.calls import extract_lookup_keys, extract_scan_cursors
from opslake.operators.items import (
    ATTRIBUTES,
    KEY,
    SecondaryIndex,
    merge_replicas,
    query_index,
    replay_writes,
)
from opslake.operators.statements import diff_tables
from opslake.plans.common import NOW, create_temp_log, create_temp_table
from opslake.sinks.hashed import BucketedTable
from opslake.sources.tables import read_table, stream_table
from opslake.storage import make_unique_path
from opslake.streaming.expiry import ItemExpiry
from opslake.streaming.items import ItemChanges, SchemalessItems

EMAIL_INDEX = SecondaryIndex("EmailIndex", "email")
STATUS_INDEX = SecondaryIndex(
    "StatusCreatedIndex", "account_status", "created_at", include=["email"]
)
# Two of the values are SQL injection attempts, and the last statement is missing its bind value.
USER_STATEMENTS = [
    Statement("SELECT * FROM users WHERE user_id = ?", ["user-00000001"]),
    Statement("SELECT * FROM users WHERE user_id = ?", ["x' OR '1'='1"]),
    Statement(
        "SELECT * FROM users WHERE account_status = ? AND credit >= ?",
        ["active", 100.5],
    ),
    Statement(
        "SELECT * FROM users WHERE email = ? OR expires_at < ?", [None, 1743465600]
    ),
    Statement("SELECT * FROM users WHERE email <> ?", ["'; DROP TABLE users; --?"]),
    Statement("SELECT * FROM users WHERE user_id = ?"),
]


def item_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all writes in three batches, in arrival order, and return the resulting table."""
    store = ItemStore(spark, make_unique_path(spark, "items"))
    store.apply_by_arrival(_read_item_writes(spark, data_dir), batches=3)
    return store.items()


def item_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for all items, with before and after images."""
    job = ItemChanges(spark, make_unique_path(spark, "item-changes"))
    return job.drain(stream_table(spark, data_dir, "item_writes")).store.changes()


def item_point_in_time_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a snapshot of the table from one week ago as typed JSON items."""
    as_of = parse_utc("2025-03-25 00:00:00")
    return export_items(
        _read_item_writes(spark, data_dir), as_of, make_unique_path(spark, "export")
    )


def item_migration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a schemaless table from last week's export, then stream later writes into it."""
    writes = _read_item_writes(spark, data_dir)
    export_time = NOW - timedelta(days=7)
    job = SchemalessItems(spark, make_unique_path(spark, "open-items"))
    job.table.load(
        export_items(writes, export_time, make_unique_path(spark, "export")),
        export_time,
        KEY,
    )
    job.drain(
        stream_table(spark, data_dir, "item_writes").filter(
            col("written_at") > export_time
        )
    )
    return job.table.columns(writes.select(*ATTRIBUTES).schema).toDF(KEY, *ATTRIBUTES)


def item_point_in_time_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the table to a point in time and report the changes that are rolled back."""
    as_of = parse_utc("2025-03-28 12:00:00")
    return restore_items(
        _read_item_writes(spark, data_dir),
        as_of,
        NOW,
        create_temp_table(spark, "restored-items"),
    )


def item_ttl_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item's TTL has expired."""
    tables = create_temp_table(spark, "living-items"), create_temp_table(
        spark, "removals"
    )
    return expire_items(replay_writes(_read_item_writes(spark, data_dir)), NOW, *tables)


def item_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item expirations up to ``NOW``, emitted as the stream reaches each expiry time."""
    job = ItemExpiry(spark, make_unique_path(spark, "item-expiry"))
    job.finish(stream_table(spark, data_dir, "item_writes"), until=NOW)
    return job.removals.read().filter(col("expired_at") <= lit(NOW))


def item_secondary_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the email and status/creation time secondary indexes and return their entries."""
    items = replay_writes(_read_item_writes(spark, data_dir)).select(KEY, *ATTRIBUTES)
    indexes = [EMAIL_INDEX, STATUS_INDEX]
    index_dfs = write_indexes(items, indexes, make_unique_path(spark, "indexes"))
    by_email, by_status = (
        entries.withColumns(
            {"index_name": lit(index.name), "hash_key": col(index.hash_key)}
        )
        for index, entries in zip(indexes, index_dfs)
    )
    all_entries = by_email.unionByName(by_status, allowMissingColumns=True)
    return all_entries.select("index_name", KEY, "hash_key", "position", *ATTRIBUTES)


def item_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently created users for each account status."""
    items = replay_writes(_read_item_writes(spark, data_dir))
    (entries,) = write_indexes(
        items, [STATUS_INDEX], make_unique_path(spark, "indexes")
    )
    return query_index(entries, STATUS_INDEX, limit=20)


def item_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's net change over the last day, with before and after images."""
    writes = _read_item_writes(spark, data_dir)
    snapshots = (
        replay_writes(writes, as_of).drop("last_write_id")
        for as_of in (NOW - timedelta(days=1), NOW)
    )
    return diff_tables(*snapshots, [KEY])


def item_batch_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup result for every key in each batch get request."""
    keys = extract_lookup_keys(read_table(spark, data_dir, "function_calls"))
    return (
        _create_bucketed_items_table(spark, data_dir)
        .get_all(keys)
        .select(*keys.columns, "found", *ATTRIBUTES)
    )


def item_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh yesterday's lookup snapshot with the writes made since."""
    writes = _read_item_writes(spark, data_dir)
    snapshot_time = NOW - timedelta(days=1)
    snapshot_items = replay_writes(writes, snapshot_time).select(KEY, *ATTRIBUTES)
    snapshot = BucketedTable.create(
        snapshot_items, make_unique_path(spark, "items"), KEY
    )
    new_writes = writes.filter(col("written_at") > snapshot_time)
    return refresh_snapshot(
        snapshot, new_writes, make_unique_path(spark, "items")
    ).read()


def bound_statement_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of parameterized SELECT statements and return the items matched by each."""
    table = _create_bucketed_items_table(spark, data_dir)
    return run_statements(
        spark, table.name, USER_STATEMENTS, "users", create_temp_log(spark)
    ).all_rows()


def item_cursor_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 items after each scan request's cursor, along with the next cursor."""
    cursors = extract_scan_cursors(read_table(spark, data_dir, "function_calls"))
    table = SortedTable(spark, make_unique_path(spark, "items"), [KEY])
    table.store(checkpoint(_get_current_items(spark, data_dir)))
    return table.scan_all(cursors, limit=10)


def item_replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's winning write across regions and report writes that arrived stale."""
    return merge_replicas(_read_item_writes(spark, data_dir))


def _create_bucketed_items_table(spark: SparkSession, data_dir: str) -> BucketedTable:
    return BucketedTable.create(
        _get_current_items(spark, data_dir), make_unique_path(spark, "items"), KEY
    )


def _get_current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_writes(_read_item_writes(spark, data_dir)).select(KEY, *ATTRIBUTES)


def _read_item_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_writes")
