"""Inventory, change, size and growth reports derived from the daily bucket scans."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    struct,
    unix_date,
    when,
)

from opslake.functions.conditions import any_of, first_matching_case
from opslake.functions.paths import depth, enclosing_folders, parent_folder
from opslake.functions.text import unquote_etag, is_non_empty
from opslake.functions.times import format_iso_timestamp
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.keys import top_by_key

MAX_RECENT_DAYS, MAX_RECENT_FILES = 365, 1000


def get_latest_scans(listings: DataFrame) -> Lookup:
    """Return a lookup of the latest ``scan_date`` for each ``bucket``."""
    latest_scans = listings.groupBy("bucket").agg(F.max("scan_date").alias("scan_date"))
    return Lookup(latest_scans, oldest_day=F.min(unix_date("scan_date")))


def filter_to_latest_scan(
    listings: DataFrame, scans: Lookup | None = None
) -> DataFrame:
    """Filter to the rows of each bucket's latest scan, without deduplicating."""
    scans = scans or get_latest_scans(listings)
    # A literal lower bound is pushed down to the file scan, so older dates are never read.
    min_scan_date = date_from_unix_date(lit(scans.figures["oldest_day"]).cast("int"))
    recent_listings = listings.filter(col("scan_date") >= min_scan_date)
    return scans.onto(recent_listings, ["bucket", "scan_date"], "left_semi")


def get_current_objects(listings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct ``bucket``, ``object_key`` and ``columns`` from each bucket's latest scan."""
    return (
        filter_to_latest_scan(listings)
        .select("bucket", "object_key", *columns)
        .distinct()
    )


def get_known_objects(listings: DataFrame) -> DataFrame:
    """Return every object ever listed, with its latest ``scan_date`` and ``size_bytes``."""
    return listings.groupBy("bucket", "object_key").agg(
        F.max("scan_date").alias("scan_date"),
        max_by("size_bytes", "scan_date").alias("size_bytes"),
    )


def to_inventory_entries(listings: DataFrame) -> DataFrame:
    """Convert listing rows to the inventory schema."""
    return listings.select(
        "bucket",
        col("object_key").alias("file_key"),
        "scan_date",
        "size_bytes",
        format_iso_timestamp("last_modified", zone="+00:00").alias("last_modified"),
        coalesce(unquote_etag("etag"), lit("")).alias("etag"),
    )


def get_recent_files(
    listings: DataFrame, today: date, days: int = 1, limit: int = 100
) -> DataFrame:
    """Return up to ``limit`` objects per bucket last seen within ``days``, latest scan first."""
    start_date = today - timedelta(days=min(days, MAX_RECENT_DAYS) - 1)
    known_objects = get_known_objects(listings.filter(col("scan_date") >= start_date))
    order_by = [desc("scan_date"), "object_key"]
    recent_objects = known_objects.filter(col("scan_date") <= today)
    return top_by_key(
        recent_objects, ["bucket"], order_by, min(limit, MAX_RECENT_FILES)
    ).select("bucket", "position", "object_key", "scan_date", "size_bytes")


def compute_scan_sizes(listings: DataFrame) -> DataFrame:
    """Compute ``files_processed`` and ``total_size`` per bucket and scan date."""
    objects = listings.select(
        "bucket", "scan_date", "object_key", "size_bytes"
    ).distinct()
    return objects.groupBy("bucket", "scan_date").agg(
        count("*").alias("files_processed"), F.sum("size_bytes").alias("total_size")
    )


def compute_scan_totals(listings: DataFrame) -> DataFrame:
    """Extend ``compute_scan_sizes`` with ``entries_left``, the count of objects in no later scan."""
    last_seen_counts = (
        get_known_objects(listings).groupBy("bucket", "scan_date").count()
    )
    totals = compute_scan_sizes(listings).join(
        last_seen_counts, ["bucket", "scan_date"], "left"
    )
    return totals.withColumn("entries_left", coalesce("count", lit(0))).drop("count")


def diff_snapshots(listings: DataFrame) -> DataFrame:
    """Return the objects inserted, modified or removed between consecutive scans of a bucket."""
    bucket_window = Window.partitionBy("bucket").orderBy("scan_date")
    adjacent_dates = {
        "scan_before": lag("scan_date").over(bucket_window),
        "scan_after": lead("scan_date").over(bucket_window),
    }
    scans = (
        listings.select("bucket", "scan_date").distinct().withColumns(adjacent_dates)
    )
    state = struct("size_bytes", "last_modified", unquote_etag("etag").alias("etag"))
    snapshots = listings.select(
        "bucket", "scan_date", "object_key", state.alias("state")
    )
    # Emit each row twice: as the new side of one comparison and the old side of the next.
    stacked = join_lookup(snapshots, scans, ["bucket", "scan_date"]).selectExpr(
        "bucket",
        "object_key",
        "state",
        "stack(2, scan_before, scan_date, true, scan_date, scan_after, false)"
        " AS (previous_scan_date, scan_date, is_new)",
    )
    state_pairs = (
        stacked.dropna(subset=["previous_scan_date", "scan_date"])
        .groupBy("bucket", "scan_date", "object_key", "previous_scan_date")
        .agg(
            F.max(when(~col("is_new"), col("state"))).alias("old"),
            F.max(when(col("is_new"), col("state"))).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    is_modified = any_of(
        old[name] != new[name] for name in ("size_bytes", "last_modified", "etag")
    )
    change_type = first_matching_case(
        {"INSERT": old.isNull(), "REMOVE": new.isNull(), "MODIFY": is_modified}
    )
    size_columns = {"old_size": old["size_bytes"], "new_size": new["size_bytes"]}
    changes = state_pairs.withColumns({"change": change_type, **size_columns})
    return changes.filter(col("change").isNotNull()).drop("old", "new")


def compute_folder_sizes(listings: DataFrame) -> DataFrame:
    """Roll up object counts and bytes for every folder of every bucket, at all depths."""
    objects = get_current_objects(listings, "size_bytes", "last_modified")
    by_parent = objects.groupBy(
        "bucket", parent_folder(col("object_key")).alias("parent")
    ).agg(
        count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("newest_modified"),
    )
    folder = col("folder")
    direct_count = when(folder == col("parent"), col("objects")).otherwise(0)
    return (
        by_parent.withColumn("folder", explode(enclosing_folders(col("parent"))))
        .groupBy("bucket", "folder", depth(folder).alias("depth"))
        .agg(
            F.sum("objects").alias("objects"),
            F.sum(direct_count).alias("direct_objects"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("newest_modified").alias("newest_modified"),
        )
    )


def find_duplicate_objects(listings: DataFrame) -> DataFrame:
    """Find duplicate objects by ETag and size, and select the oldest copy to keep."""
    etag = unquote_etag("etag").alias("etag")
    objects = get_current_objects(listings, "size_bytes", "last_modified", etag)
    sort_key = struct(
        col("last_modified").isNull(), "last_modified", "bucket", "object_key"
    )
    by_bucket = (
        objects.filter(is_non_empty(col("etag")) & (col("size_bytes") > 0))
        .groupBy("etag", "size_bytes", "bucket")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("oldest"))
    )
    by_content = by_bucket.groupBy("etag", "size_bytes").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("buckets"),
        F.min("oldest").alias("keep"),
    )
    return by_content.filter(col("copies") > 1).select(
        "etag",
        "size_bytes",
        "copies",
        "buckets",
        (col("size_bytes") * (col("copies") - 1)).alias("spare_bytes"),
        col("keep.bucket").alias("keep_bucket"),
        col("keep.object_key").alias("keep_key"),
    )


def forecast_growth(listings: DataFrame, target_date: date) -> DataFrame:
    """Fit each bucket's daily growth by least squares and forecast its size on ``target_date``."""
    # Sizes are relative to the latest scan, to avoid floating-point precision loss on large buckets.
    # Days are relative to the target date, so the forecast follows from the intercept.
    latest_size = max_by("total_size", "scan_date").over(Window.partitionBy("bucket"))
    size_delta = col("total_size") - col("latest_bytes")
    day_offset = datediff("scan_date", lit(target_date))
    sizes = compute_scan_sizes(listings).withColumn("latest_bytes", latest_size)
    return sizes.groupBy("bucket").agg(
        count("*").alias("scans"),
        F.max("latest_bytes").alias("latest_bytes"),
        regr_slope(size_delta, day_offset).alias("bytes_per_day"),
        (F.max("latest_bytes") + regr_intercept(size_delta, day_offset)).alias(
            "forecast_bytes"
        ),
    )
