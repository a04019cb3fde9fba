"""Storage policies: lifecycle tiers, effective tags, and queue and log retention."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)

from opslake.functions.conditions import any_of, first_matching_case
from opslake.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    utc_date,
    periods_between,
)
from opslake.operators.inventory import get_current_objects


@dataclass(frozen=True)
class LifecyclePolicy:
    """Age thresholds that block blobs under ``prefixes`` must *exceed* to change tier."""

    prefixes: Sequence[str] = ("logs/",)
    cool_after_days: int = 30
    archive_after_days: int = 90
    delete_after_days: int = 365


@dataclass(frozen=True)
class LogRetention:
    """Log retention in days, set by the first matching log group prefix or else the default."""

    default_days: int = 7
    days_by_prefix: Sequence[tuple[str, int]] = (("/traces/", 30),)

    def days(self) -> Column:
        """Return the retention period in days for a row's ``log_group``."""
        by_prefix = [
            when(col("log_group").startswith(p), d) for p, d in self.days_by_prefix
        ]
        return coalesce(*by_prefix, lit(self.default_days))

    def expiry(self) -> Column:
        """Return the last timestamp at which a log line is retained."""
        return add_seconds("logged_at", self.days() * SECONDS_PER_DAY)

    def keeps(self, now: datetime) -> Column:
        """Return true for log lines still within their retention period."""
        return self.expiry() >= lit(now)


def assign_tiers(
    listings: DataFrame, now: datetime, policy: LifecyclePolicy = LifecyclePolicy()
) -> DataFrame:
    """Return the current objects covered by ``policy``, with their ``age_days`` and ``tier``."""
    is_block_blob = col("blob_type").isNull() | (col("blob_type") == "BlockBlob")
    matches_prefix = any_of(
        col("object_key").startswith(prefix) for prefix in policy.prefixes
    )
    age = col("age_days")
    tier = first_matching_case(
        {
            "delete": age > policy.delete_after_days,
            "archive": age > policy.archive_after_days,
            "cool": age > policy.cool_after_days,
        },
        otherwise="hot",
    )
    return (
        get_current_objects(listings, "size_bytes", "last_modified", "blob_type")
        .filter(matches_prefix & is_block_blob)
        .withColumn(
            "age_days",
            periods_between("last_modified", lit(now), SECONDS_PER_DAY).cast("int"),
        )
        .select("bucket", "object_key", "size_bytes", "age_days", tier.alias("tier"))
    )


def effective_tags(
    listings: DataFrame,
    defaults: Mapping[str, Column | str],
    enforced: Mapping[str, Column | str],
) -> DataFrame:
    """Return one row per current object and tag.

    Object tags override ``defaults``, and ``enforced`` tags override both.
    """

    def build_tag(name: Column | str, value: Column | str, source: str) -> Column:
        return struct(
            lit(name).alias("tag_name"),
            lit(value).alias("tag_value"),
            lit(source).alias("tag_source"),
        )

    tags_by_precedence = reverse(
        concat(
            array(
                *(build_tag(name, value, "default") for name, value in defaults.items())
            ),
            transform(
                coalesce("tags", array()),
                lambda t: build_tag(t["name"], t["value"], "object"),
            ),
            array(
                *(
                    build_tag(name, value, "enforced")
                    for name, value in enforced.items()
                )
            ),
        )
    )
    objects = get_current_objects(listings, "tags").withColumn(
        "tags", tags_by_precedence
    )
    candidate_tags = objects.select(
        "bucket", "object_key", col("tags.tag_name").alias("names"), posexplode("tags")
    )
    has_precedence = array_position("names", col("col.tag_name")) == col("pos") + 1
    return candidate_tags.filter(has_precedence).select("bucket", "object_key", "col.*")


def is_retained(entered_at: Column, retention: timedelta, now: datetime) -> Column:
    """Return true if ``entered_at`` is between ``now - retention`` and ``now``, inclusive."""
    return entered_at.between(lit(now - retention), lit(now))


def summarize_retention_by_day(
    entries: DataFrame, retention: timedelta, now: datetime
) -> DataFrame:
    """Count ``retained`` and ``expired`` queue entries by the UTC date of ``entered_at``."""
    entered_at = col("entered_at")
    retained = is_retained(entered_at, retention, now)
    return (
        entries.filter(entered_at <= lit(now))
        .groupBy(utc_date(entered_at).alias("entered_on"))
        .agg(
            count_if(retained).alias("retained"),
            count_if(~retained).alias("expired"),
            F.min(when(retained, entered_at)).alias("oldest_retained_at"),
        )
    )


def build_purge_report(
    log_lines: DataFrame, retention: LogRetention, now: datetime
) -> DataFrame:
    """Report the distinct lines retained and purged, and the bytes freed, per log group."""
    retained = retention.keeps(now)
    line_sizes = log_lines.select(
        "line_id", "log_group", "logged_at", octet_length("message").alias("size")
    )
    return (
        line_sizes.distinct()
        .groupBy("log_group", retention.days().alias("retention_days"))
        .agg(
            count_if(retained).alias("kept_lines"),
            count_if(~retained).alias("purged_lines"),
            F.sum(when(retained, 0).otherwise(col("size"))).alias("purged_bytes"),
            F.min(when(retained, col("logged_at"))).alias("oldest_kept_at"),
        )
    )
