"""Maintains the inventory of stored objects and serves queries against it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, inline, lit

from opslake.execution import checkpoint
from opslake.operators.calls import parse_search_requests
from opslake.operators.inventory import (
    to_inventory_entries,
    get_known_objects,
    get_recent_files,
    compute_scan_sizes,
)
from opslake.operators.listing import search_names
from opslake.operators.policies import LifecyclePolicy, assign_tiers
from opslake.operators.shaping import route
from opslake.sinks.keyed import LatestTable
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table
from opslake.sources.folders import scan_folder
from opslake.sources.tables import SCHEMAS


class Inventory:
    """A table of the latest entry per bucket and key, partitioned by scan date.

    Each scan writes only its own entries and commits them atomically.
    """

    def __init__(self, spark: SparkSession, path: str, log: OperationLog):
        self.table = LatestTable(
            spark, path, ["bucket", "file_key"], ["scan_date"], ["scan_date"]
        )
        self.log = log

    def apply_scan(self, listings: DataFrame, scan_date: date) -> None:
        """Upsert the listings for ``scan_date``. Reruns and out-of-order dates are safe."""
        self.apply_all(listings.filter(col("scan_date") == scan_date))

    def apply_all(self, listings: DataFrame) -> None:
        """Upsert all scans in ``listings`` in a single write, and log each scan."""
        self.table.merge(to_inventory_entries(listings))
        self.log.record("s3_scan", compute_scan_sizes(listings))

    def scan(self, folder: str, bucket: str, scan_date: date) -> None:
        """List ``folder`` recursively, including hidden files, and apply it as a bucket scan."""
        scan_columns = {
            "bucket": lit(bucket),
            "scan_date": lit(scan_date),
            "etag": lit(""),
        }
        self.apply_scan(
            scan_folder(self.table.spark, folder).withColumns(scan_columns), scan_date
        )

    def read(self, scan_date: date | None = None) -> DataFrame:
        """Return all entries, or those last seen on ``scan_date``, pruning earlier partitions."""
        if not self.table.exists():
            return to_inventory_entries(
                self.table.spark.createDataFrame([], SCHEMAS["object_listings"])
            )
        if scan_date is None:
            return self.table.read()
        entries = self.table.read(
            restrict=lambda df: df.filter(col("scan_date") >= scan_date)
        )
        return entries.filter(col("scan_date") == scan_date)


def list_recent(
    listings: DataFrame, today: date, days: int, limit: int, log: OperationLog
) -> DataFrame:
    """Return the result of ``get_recent_files`` and log the file count per bucket."""
    recent = checkpoint(get_recent_files(listings, today, days, limit))
    log.record("list_files", recent.groupBy("bucket", lit(days).alias("days")).count())
    return recent


def process_search_requests(
    calls: DataFrame, listings: DataFrame, log: OperationLog
) -> DataFrame:
    """Return one row per search call and match, and log each call's match count or error."""
    requests = checkpoint(parse_search_requests(calls))
    valid, rejected = route(requests, col("error").isNull())
    results = search_names(valid, get_known_objects(listings))
    match_count = coalesce(array_size("entries"), lit(0)).alias("count")
    counts = results.select(*requests.columns, match_count)
    log.record(
        "search_files",
        counts.unionByName(rejected.drop("limit"), allowMissingColumns=True),
    )
    return results.select("call_id", "search_name", inline("entries")).select(
        "call_id",
        "position",
        "search_name",
        "bucket",
        "object_key",
        "scan_date",
        "size_bytes",
    )


def write_tier_lists(
    listings: DataFrame,
    now: datetime,
    path: str,
    policy: LifecyclePolicy = LifecyclePolicy(),
) -> DataFrame:
    """Write the objects that ``policy`` covers as a table partitioned by tier, and return it."""
    tiers = Table(listings.sparkSession, path, partition_by=["tier"])
    return tiers.replace(assign_tiers(listings, now, policy))
