"""Derive object history and state from creation and deletion events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, unix_date, when

from opslake.functions.conditions import first_matching_case
from opslake.functions.times import SECONDS_PER_DAY, add_seconds
from opslake.operators.inventory import filter_to_latest_scan, get_latest_scans
from opslake.operators.keys import latest_by_key
from opslake.operators.ordered import next_non_null, running_sum, scan_in_order

OBJECT_KEYS = ["bucket", "object_key"]
EVENT_ORDER = ["event_time", "event_id"]


def build_version_history(
    changes: DataFrame, now: datetime, feed_days: int = 7
) -> DataFrame:
    """Return one row per creation with its version number, validity interval and end reason."""
    is_creation = col("is_creation")
    next_event = col("following")
    versioned_events = scan_in_order(
        changes.distinct(),
        OBJECT_KEYS,
        EVENT_ORDER,
        {
            "version_no": running_sum(is_creation.cast("int")),
            "following": next_non_null(struct("event_time", "is_creation")),
        },
        sample_from=changes,
    )
    end_reasons = {
        "overwrite": next_event["is_creation"],
        "delete": next_event.isNotNull(),
    }
    return versioned_events.filter(is_creation).select(
        *OBJECT_KEYS,
        "version_no",
        "event_id",
        "size_bytes",
        col("event_time").alias("valid_from"),
        next_event["event_time"].alias("valid_to"),
        first_matching_case(end_reasons).alias("ended_by"),
        (col("event_time") >= lit(now - timedelta(days=feed_days))).alias(
            "in_change_feed"
        ),
    )


def find_soft_deleted(
    changes: DataFrame, now: datetime, retention_days: int = 7
) -> DataFrame:
    """Return objects that are deleted as of ``now`` and whether they can still be restored."""
    if not 1 <= retention_days <= 365:
        raise ValueError(
            f"deleted objects are kept for 1 to 365 days, not {retention_days}"
        )
    objects = (
        changes.filter(col("event_time") <= lit(now))
        .groupBy(*OBJECT_KEYS)
        .agg(
            F.max(struct(*EVENT_ORDER, "is_creation")).alias("last"),
            F.max(when(col("is_creation"), col("event_time"))).alias("last_created_at"),
        )
    )
    purge_at = add_seconds("last.event_time", retention_days * SECONDS_PER_DAY)
    return objects.filter(~col("last.is_creation")).select(
        *OBJECT_KEYS,
        col("last.event_time").alias("deleted_at"),
        purge_at.alias("purge_at"),
        (purge_at >= lit(now)).alias("restorable"),
        "last_created_at",
    )


def reconcile(changes: DataFrame, listings: DataFrame, scan_hour: int = 2) -> DataFrame:
    """Reconcile each bucket's latest scan with each object's last event as of that scan."""
    scans = get_latest_scans(listings)
    scan_epoch_seconds = (
        unix_date("scan_date").cast("long") * SECONDS_PER_DAY + scan_hour * 3600
    )
    before_scan = col("event_time") <= timestamp_seconds(scan_epoch_seconds)
    latest_events = latest_by_key(
        scans.onto(changes, ["bucket"]).filter(before_scan), OBJECT_KEYS, EVENT_ORDER
    )
    listings_by_object = filter_to_latest_scan(listings, scans).groupBy(*OBJECT_KEYS)
    listed_sizes = listings_by_object.agg(F.max("size_bytes").alias("listed_size"))
    is_created = col("is_creation")
    is_listed = col("listed_size").isNotNull()
    finding = first_matching_case(
        {
            "missing": is_created & ~is_listed,
            "lingering": ~is_created & is_listed,
            "size_differs": col("size_bytes") != col("listed_size"),
        },
        otherwise="agrees",
    )
    return latest_events.join(listed_sizes, OBJECT_KEYS, "left").select(
        *OBJECT_KEYS,
        "event_id",
        col("size_bytes").alias("event_size"),
        "listed_size",
        finding.alias("finding"),
    )
