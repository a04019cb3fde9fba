"""Command-line interface: ``python -m opslake <command> ...``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from opslake.functions.times import parse_utc
from opslake.jobs import archives, people
from opslake.jobs.exports import export_lines
from opslake.jobs.inventory import Inventory
from opslake.jobs.loading import TableLoader
from opslake.jobs.open_items import OpenItemTable
from opslake.jobs.pages import PageRequest, read_page
from opslake.jobs.search_index import SearchIndex
from opslake.jobs.statements import Statement, bind_statement
from opslake.operators.networks import NetworkTable
from opslake.plans import all_queries
from opslake.session import build_session
from opslake.sinks.hashed import BucketedTable
from opslake.sinks.operation_log import OperationLog
from opslake.sources.archive_table import ArchiveTable
from opslake.sources.folders import scan_folder
from opslake.sources.tables import read_table, stream_table
from opslake.streaming.alarms import AlarmWatcher
from opslake.streaming.events import NotificationIntake
from opslake.streaming.folders import FolderFeed, FolderPoller, FolderWatcher
from opslake.streaming.routing import PatternRouter
from opslake.streaming.standard import STREAM_JOBS, start_job


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then preview its result or write it in full to ``--output``."""
    options = vars(_build_parser().parse_args(argv))
    command, master, output = (
        options.pop(name) for name in ("command", "master", "output")
    )
    if command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    result_df = command(build_session(master), **options)
    if result_df is None:
        return
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on the standard tables."""
    return all_queries()[name](spark, data_dir)


def _run_stream(spark: SparkSession, **job: str | int) -> None:
    """Run a streaming job from its last checkpoint, until caught up or at an interval."""
    start_job(spark, **job).awaitTermination()


def _flush_alarms(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Flush the pending notifications of the alarm job in a folder once its input has ended."""
    job = AlarmWatcher(spark, folder, read_table(spark, data_dir, "alarm_rules"))
    job.flush()
    return job.notifications.read()


def _watch_folder(
    spark: SparkSession,
    watched: str,
    folder: str,
    interval: str | None = None,
    max_files: int = 10,
) -> None:
    """Copy new and modified files from a folder, until caught up or at an interval."""
    _run_poller(FolderWatcher(spark, folder, watched, max_files), interval)


def _ingest_notifications(
    spark: SparkSession, source: str, folder: str, interval: str | None = None
) -> None:
    """Ingest a folder of JSON notifications into an events table, quarantining invalid ones."""
    _run_poller(FolderFeed(NotificationIntake(spark, folder), source), interval)


def _run_poller(poller: FolderPoller, interval: str | None) -> None:
    if interval:
        poller.start(interval).awaitTermination()
    else:
        poller.catch_up()


def _list_archive_members(
    spark: SparkSession, source: str, unpack: str = "false"
) -> DataFrame:
    """List the members of a folder's archives and verify those matching a SQL predicate."""
    return ArchiveTable.of_folder(spark, source).members(expr(unpack))


def _index_folder(
    spark: SparkSession, folder: str, index: str, bucket: str = "files"
) -> None:
    """Scan a folder recursively and add its new keys to a search index."""
    SearchIndex(spark, index).add(
        scan_folder(spark, folder).withColumn("bucket", lit(bucket))
    )


def _search_index(spark: SparkSession, index: str, term: str) -> DataFrame:
    """Find the indexed keys that contain a term, ignoring case."""
    return SearchIndex(spark, index).search(term)


def _write_hashed_table(
    spark: SparkSession, source: str, table: str, key: str, buckets: int | None = None
) -> None:
    """Write a Parquet table hash-bucketed by key, for lookups."""
    BucketedTable.create(spark.read.parquet(source), table, key, buckets)


def _query_hashed_table(
    spark: SparkSession, table: str, statement: str, values: str = "[]"
) -> DataFrame:
    """Run a SELECT on a bucketed table, aliased as items, with bind parameters given as JSON."""
    parameterized_statement = Statement(
        statement, json.loads(values, parse_float=Decimal)
    )
    return bind_statement(
        spark, BucketedTable(spark, table).name, parameterized_statement
    )


def _apply_changes(
    spark: SparkSession,
    table: str,
    put: str,
    destination: str,
    delete: str | None = None,
) -> None:
    """Write the next snapshot of a bucketed table, applying upserts and deletes from Parquet."""
    deletes_df = spark.read.parquet(delete) if delete else None
    BucketedTable(spark, table).changed(
        destination, spark.read.parquet(put), deletes_df
    )


def _export_items(
    spark: SparkSession, table: str, destination: str, key: str = "id"
) -> DataFrame:
    """Export a table of open items as typed JSON, including each item's key as an attribute."""
    return OpenItemTable(spark, table).export(destination, key)


def _import_items(
    spark: SparkSession, source: str, table: str, as_of: str, key: str = "id"
) -> DataFrame:
    """Load an export into a table of open items as of a UTC timestamp, and show invalid lines."""
    return OpenItemTable(spark, table).load(
        export_lines(spark, source), parse_utc(as_of), key
    )


def _route_events(
    spark: SparkSession,
    rules: str,
    data_dir: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Route storage events using a Parquet table of patterns, until caught up or at an interval."""
    router = PatternRouter(spark, folder, lambda: spark.read.parquet(rules))
    router.start(
        stream_table(spark, data_dir, "storage_events"), interval
    ).awaitTermination()


def _networks(
    spark: SparkSession,
    rules: str,
    source: str | None = None,
    address: str = "client_ip",
) -> DataFrame:
    """Match Parquet rows to networks by longest prefix; without a source, show malformed rules."""
    networks = NetworkTable(spark.read.parquet(rules))
    return (
        networks.match(spark.read.parquet(source), address)
        if source
        else networks.malformed
    )


def _load(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Load a folder of CSV files into tables."""
    return TableLoader(spark, database).load_folder(source)


def _page(spark: SparkSession, database: str, **request: str | int) -> DataFrame:
    """Read one page of a loaded table."""
    log = OperationLog(spark, f"{database}/log")
    return read_page(spark, database, PageRequest(**request), log)


def _scan_folder(
    spark: SparkSession,
    folder: str,
    inventory: str,
    scan_date: str,
    bucket: str = "files",
) -> DataFrame:
    """Scan a folder recursively and merge the listing into an inventory for a scan date."""
    inventory_table = _open_inventory(spark, inventory)
    inventory_table.scan(folder, bucket, date.fromisoformat(scan_date))
    return inventory_table.read()


def _apply_scan(
    spark: SparkSession, data_dir: str, inventory: str, scan_date: str
) -> DataFrame:
    """Merge one scan date from the object_listings table into an inventory."""
    inventory_table = _open_inventory(spark, inventory)
    inventory_table.apply_scan(
        read_table(spark, data_dir, "object_listings"), date.fromisoformat(scan_date)
    )
    return inventory_table.read()


def _open_inventory(spark: SparkSession, folder: str) -> Inventory:
    return Inventory(spark, f"{folder}/entries", OperationLog(spark, f"{folder}/log"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "opslake", description="File operations and event analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    name_choices = {_query: all_queries(), _run_stream: STREAM_JOBS}

    def add_command(
        command_name: str, command: Callable, *required: str, **optional: type
    ) -> None:
        subparser = subparsers.add_parser(
            command_name,
            help=command.__doc__.replace("`", ""),
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        if command in name_choices:
            subparser.add_argument(
                "name",
                choices=name_choices[command],
                metavar="name",
                help="%(choices)s",
            )
        for argument in required:
            subparser.add_argument(argument)
        for option, option_type in optional.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", type=option_type)

    add_command("query", _query, "data_dir")
    add_command(
        "stream", _run_stream, "data_dir", "folder", interval=str, max_files=int
    )
    add_command("flush-alarms", _flush_alarms, "data_dir", "folder")
    add_command(
        "watch", _watch_folder, "watched", "folder", interval=str, max_files=int
    )
    add_command(
        "notifications", _ingest_notifications, "source", "folder", interval=str
    )
    add_command("people-lists", people.filter_list_folder, "source", "destination")
    add_command(
        "people-workbooks",
        people.filter_workbook_folder,
        "source",
        "destination",
        pattern=str,
    )
    add_command("extract", archives.extract_folder, "source", "destination")
    add_command("members", _list_archive_members, "source", unpack=str)
    add_command("load", _load, "source", "database")
    add_command(
        "page",
        _page,
        "database",
        "table_name",
        order_by=str,
        order_dir=str,
        limit=int,
        offset=int,
    )
    add_command("scan", _scan_folder, "folder", "inventory", "scan_date", bucket=str)
    add_command("apply-scan", _apply_scan, "data_dir", "inventory", "scan_date")
    add_command("index", _index_folder, "folder", "index", bucket=str)
    add_command("search", _search_index, "index", "term")
    add_command("hash", _write_hashed_table, "source", "table", "key", buckets=int)
    add_command("select", _query_hashed_table, "table", "statement", values=str)
    add_command("change", _apply_changes, "table", "put", "destination", delete=str)
    add_command("export-items", _export_items, "table", "destination", key=str)
    add_command("import-items", _import_items, "source", "table", "as_of", key=str)
    add_command("route", _route_events, "rules", "data_dir", "folder", interval=str)
    add_command("networks", _networks, "rules", source=str, address=str)
    return parser
