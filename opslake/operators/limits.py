"""Per-minute rate limits and daily quotas for client requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_date

from opslake.execution import checkpoint
from opslake.functions.times import period_start, utc_date
from opslake.operators.joins import join_lookup
from opslake.operators.ordered import row_number, scan_in_order
from opslake.operators.traffic import filter_access_rows

REQUEST_ORDER = ["requested_at", "request_id"]


def find_rate_limited_requests(request_log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the requests after the first ``limit`` per client IP and calendar minute."""
    keys = ["client_ip", "minute_start"]
    df = filter_access_rows(request_log).filter(col("client_ip").isNotNull())
    df = df.select(
        *REQUEST_ORDER, "client_ip", period_start("requested_at", 60).alias(keys[1])
    )
    # The count with duplicates is a cheap upper bound, so only minutes over the limit get sorted.
    over_limit_keys = (
        df.groupBy(*keys).count().filter(col("count") > limit).drop("count")
    )
    candidates = join_lookup(df, over_limit_keys, keys, "left_semi")
    numbered = scan_in_order(
        candidates.distinct(),
        keys,
        REQUEST_ORDER,
        {"request_no": row_number(), "from_end": row_number(backwards=True)},
        {"minute_requests": col("request_no") + col("from_end") - 1},
        sample_from=candidates,
    )
    throttled = numbered.filter(col("request_no") > limit)
    return throttled.select("request_id", *keys, "request_no", "minute_requests")


def compute_quota_usage(request_log: DataFrame, quota: int = 10_000) -> DataFrame:
    """Compute daily ``quota`` usage, first rejection time and rolling 7-day usage per API key."""
    day_keys = ["api_key_id", "usage_date"]
    hour_keys = ["api_key_id", "hour"]
    df = filter_access_rows(request_log).filter(col("api_key_id").isNotNull())
    df = df.select(
        *REQUEST_ORDER, "api_key_id", period_start("requested_at", 3600).alias("hour")
    )
    running_total = F.sum("count").over(Window.partitionBy(*day_keys).orderBy("hour"))
    hourly = (
        df.distinct()
        .groupBy(*hour_keys)
        .count()
        .withColumn("usage_date", utc_date("hour"))
    )
    hourly = checkpoint(
        hourly.withColumn("left_before", quota - (running_total - col("count")))
    )

    # Only the requests in the hour when the quota is first exceeded need to be sorted.
    remaining = col("left_before")
    breach_hours = hourly.filter((remaining >= 0) & (remaining < col("count"))).drop(
        "count"
    )
    candidates = join_lookup(df, breach_hours, hour_keys)
    numbered = scan_in_order(
        candidates.distinct(),
        hour_keys,
        REQUEST_ORDER,
        {"n": row_number()},
        sample_from=candidates,
    )
    first_rejections = numbered.filter(col("n") == remaining + 1).select(
        *day_keys, col("requested_at").alias("first_refused_at")
    )

    used = col("used")
    week_window = (
        Window.partitionBy("api_key_id")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-6, 0)
    )
    daily = hourly.groupBy(*day_keys).agg(F.sum("count").alias("used"))
    return daily.join(first_rejections, day_keys, "left").select(
        *day_keys,
        used,
        greatest(quota - used, lit(0)).alias("remaining"),
        (used > quota).alias("over_quota"),
        "first_refused_at",
        F.sum(used).over(week_window).alias("used_last_7_days"),
    )
