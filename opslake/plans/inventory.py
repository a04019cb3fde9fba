"""Queries over the daily bucket inventory scans."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from opslake.jobs.inventory import (
    Inventory,
    list_recent,
    process_search_requests,
    write_tier_lists,
)
from opslake.jobs.search_index import SearchIndex
from opslake.operators import inventory, listing
from opslake.operators.calls import parse_listing_requests, parse_search_requests
from opslake.operators.paging import build_cursor_pages
from opslake.operators.policies import effective_tags
from opslake.operators.shaping import route
from opslake.plans.common import NOW, create_temp_log
from opslake.sources.tables import read_table
from opslake.storage import make_unique_path

LAST_SCAN_DAY = NOW.date() - timedelta(days=1)


def inventory_scan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily scans into the inventory in order and return its final state."""
    inventory_table = Inventory(
        spark, make_unique_path(spark, "inventory"), create_temp_log(spark)
    )
    inventory_table.apply_all(_read_listings(spark, data_dir))
    return inventory_table.read()


def inventory_recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 50 entries per bucket from the last seven days, most recent day first."""
    return list_recent(
        _read_listings(spark, data_dir),
        LAST_SCAN_DAY,
        days=7,
        limit=50,
        log=create_temp_log(spark),
    )


def inventory_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory entries that match each search request by name."""
    calls = read_table(spark, data_dir, "function_calls")
    return process_search_requests(
        calls, _read_listings(spark, data_dir), create_temp_log(spark)
    )


def inventory_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the object key index incrementally and summarize it per bucket and n-gram."""
    index = SearchIndex(spark, make_unique_path(spark, "search-index"))
    for scans in route(
        _read_listings(spark, data_dir), col("scan_date") < lit(LAST_SCAN_DAY)
    ):
        index.add(scans)
    return index.summary()


def inventory_indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the search index to find all entries whose key contains a requested search term."""
    index = SearchIndex(spark, make_unique_path(spark, "search-index"))
    index.add(_read_listings(spark, data_dir))
    requests = parse_search_requests(read_table(spark, data_dir, "function_calls"))
    return index.search_all(
        requests.filter(isnull("error")).selectExpr("search_name AS term")
    )


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 100 objects under the folder of each listing request."""
    calls = read_table(spark, data_dir, "function_calls")
    requests = parse_listing_requests(calls, "list_objects", plus_is_space=True)
    objects = listing.list_objects(requests, _read_listings(spark, data_dir))
    return objects.select(
        "call_id", "position", *objects.drop("call_id", "position").columns
    )


def blob_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all blobs under each requested folder."""
    calls = read_table(spark, data_dir, "function_calls")
    requests = parse_listing_requests(calls, "list_blobs", plus_is_space=False)
    return listing.list_blobs(requests, _read_listings(spark, data_dir))


def inventory_scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file and byte totals per scan, and count the entries last seen in that scan."""
    return inventory.compute_scan_totals(_read_listings(spark, data_dir))


def inventory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects added, changed or removed between consecutive scans of a bucket."""
    return inventory.diff_snapshots(_read_listings(spark, data_dir))


def inventory_cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each bucket's keys, 100 per page, with cursors and name matches for "report"."""
    return build_cursor_pages(
        _read_listings(spark, data_dir), listing.name_contains("object_key", "report")
    )


def lifecycle_tiering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log object a storage tier based on its age."""
    return write_tier_lists(
        _read_listings(spark, data_dir), NOW, make_unique_path(spark, "tiers")
    )


def object_tag_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each object's effective tags and the source of each value."""
    defaults = {"Environment": "Dev", "Owner": "platform"}
    return effective_tags(
        _read_listings(spark, data_dir), defaults, {"Project": col("bucket")}
    )


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and bytes for every folder, at all depths."""
    return inventory.compute_folder_sizes(_read_listings(spark, data_dir))


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with duplicate content and the bytes used by the copies."""
    return inventory.find_duplicate_objects(_read_listings(spark, data_dir))


def storage_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bucket's daily growth and forecast its size in 30 days."""
    return inventory.forecast_growth(
        _read_listings(spark, data_dir), LAST_SCAN_DAY + timedelta(days=30)
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_listings")
