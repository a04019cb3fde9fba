"""Request log reports. Duplicate deliveries of the same request are counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    percentile_approx,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import holds
from opslake.functions.times import period_start, add_seconds, utc_date, within_last
from opslake.functions.web import status_in_class
from opslake.operators.joins import join_lookup
from opslake.operators.ordered import row_number, scan_in_order

METRIC_PERIOD_SECONDS = 300
MAX_CLIENT_ERRORS = 10
MAX_SERVER_ERRORS = 5
MAX_AVERAGE_LATENCY_MS = 5000

HEALTH_CHECKS = ("/health", "/ready", "/", "/api/status")
FAST_RESPONSE_MS = 2000

_PERCENTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 14


def filter_access_rows(request_log: DataFrame) -> DataFrame:
    """Return access rows, excluding firewall decisions and probes. Does not deduplicate."""
    return request_log.filter(col("category") == "access")


def deduplicate_requests(request_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate served requests, shuffling only ``request_id`` and ``columns``."""
    return filter_access_rows(request_log).select("request_id", *columns).distinct()


def count_statuses(
    request_log: DataFrame, lookback: timedelta, now: datetime
) -> DataFrame:
    """Count requests per status code in the ``lookback`` window, ranked by descending count."""
    recent = request_log.filter(within_last(col("requested_at"), lookback, now))
    counts = deduplicate_requests(recent, "status_code").groupBy("status_code").count()
    sort_key = struct(
        (-col("count")).alias("rarity"),
        isnull("status_code").alias("is_null"),
        "status_code",
    )
    ranked = checkpoint(counts.withColumn("rank", sort_key))
    return scan_in_order(ranked, [], ["rank"], {"position": row_number()}).select(
        col("position").cast("int"), "status_code", col("count").alias("requests")
    )


def get_recent_requests(
    request_log: DataFrame, lookback: timedelta, now: datetime
) -> DataFrame:
    """Return requests within ``lookback``, numbered newest first, with a ``success`` flag."""
    recent = request_log.filter(within_last(col("requested_at"), lookback, now))
    columns = ["requested_at", "site", "status_code", "duration_ms"]
    numbered = scan_in_order(
        deduplicate_requests(recent, *columns),
        [],
        ["requested_at", "request_id"],
        {"position": row_number(backwards=True)},
        sample_from=filter_access_rows(recent),
    )
    is_success = status_in_class(col("status_code"), 1, 2, 3)
    return numbered.select(
        "request_id", "position", *columns, is_success.alias("success")
    )


def get_blocked_requests(request_log: DataFrame) -> DataFrame:
    """Return firewall-blocked requests with each client's blocked and served request counts."""
    is_blocked = (col("category") == "firewall") & (col("waf_action") == "Block")
    is_served = (col("category") == "access") & (col("status_code") == "200")
    client_requests = request_log.filter(
        (is_blocked | is_served) & col("client_ip").isNotNull()
    )
    client_counts = (
        client_requests.select(
            "request_id", "client_ip", holds(is_blocked).alias("blocked")
        )
        .distinct()
        .groupBy("client_ip")
        .agg(
            count_if("blocked").alias("client_blocks"),
            count_if(~col("blocked")).alias("client_served"),
        )
    )
    columns = ["request_id", "requested_at", "site", "client_ip", "uri"]
    blocked = request_log.filter(is_blocked).select(*columns).distinct()
    joined = join_lookup(
        blocked, client_counts.filter(col("client_blocks") > 0), ["client_ip"], "left"
    )
    return joined.select(*columns, "client_blocks", "client_served")


def compute_request_metrics(request_log: DataFrame) -> DataFrame:
    """Compute request counts, error counts, latency and alarms per site and five-minute period."""
    status = col("status_code")
    requests = deduplicate_requests(
        request_log,
        "site",
        period_start("requested_at", METRIC_PERIOD_SECONDS).alias("period_start"),
        status,
        "duration_ms",
    )
    metrics = requests.groupBy("site", "period_start").agg(
        count("*").alias("requests"),
        count_if(status_in_class(status, 4)).alias("client_errors"),
        count_if(status_in_class(status, 5)).alias("server_errors"),
        avg("duration_ms").alias("avg_latency_ms"),
        F.max("duration_ms").alias("max_latency_ms"),
    )
    # The window runs over one aggregated row per period, so high-traffic sites do not cause skew.
    slow_period = when(
        col("avg_latency_ms") > MAX_AVERAGE_LATENCY_MS, col("period_start")
    )
    prev_slow_period = lag(slow_period).over(
        Window.partitionBy("site").orderBy("period_start")
    )
    return metrics.withColumns(
        {
            "client_alarm": col("client_errors") > MAX_CLIENT_ERRORS,
            "server_alarm": col("server_errors") > MAX_SERVER_ERRORS,
            "latency_alarm": holds(
                add_seconds(prev_slow_period, METRIC_PERIOD_SECONDS) == slow_period
            ),
        }
    )


def evaluate_health_checks(
    request_log: DataFrame, checks: Sequence[str] = HEALTH_CHECKS, min_passed: int = 3
) -> DataFrame:
    """Evaluate ``checks`` per probe round, marking it ``healthy`` if at least ``min_passed`` pass.

    ``fast`` is based on the first check's response time, and is null unless all checks pass.
    """
    uri = col("uri")
    probes = request_log.filter(
        (col("category") == "probe") & col("probe_round").isNotNull()
    )
    failures = [
        when(count_if((uri == check) & (col("status_code") == "200")) == 0, check)
        for check in checks
    ]
    probe_rounds = probes.groupBy("probe_round").agg(
        F.min("requested_at").alias("started_at"),
        array_compact(array(*failures)).alias("failed_checks"),
        F.max(when(uri == checks[0], col("duration_ms"))).alias("slowest_ms"),
    )
    passed_count = len(checks) - size("failed_checks")
    return probe_rounds.select(
        "probe_round",
        "started_at",
        passed_count.alias("passed"),
        "failed_checks",
        (passed_count >= min_passed).alias("healthy"),
        when(passed_count == len(checks), col("slowest_ms") < FAST_RESPONSE_MS).alias(
            "fast"
        ),
    )


def compute_daily_latency(request_log: DataFrame) -> DataFrame:
    """Compute latency percentiles per site and day using mergeable sketches (0.05% rank error)."""
    with_duration = request_log.filter(col("duration_ms").isNotNull())
    requests = deduplicate_requests(
        with_duration, "site", _request_date(), "duration_ms"
    )
    quantiles = percentile_approx(
        "duration_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return requests.groupBy("site", "request_date").agg(
        count("*").alias("requests"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
        ),
        F.max("duration_ms").alias("max_ms"),
    )


def estimate_daily_clients(request_log: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct client IPs per site, with about 1% error.

    The rolling count merges the daily HyperLogLog sketches, so requests are read only once.
    """
    with_client_ip = request_log.filter(col("client_ip").isNotNull())
    client_hash = xxhash64("client_ip").alias("client")
    daily_sketches = (
        deduplicate_requests(with_client_ip, "site", _request_date(), client_hash)
        .groupBy("site", "request_date")
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("client", _HLL_LG_CONFIG_K).alias("seen"),
        )
    )
    rolling_window = (
        Window.partitionBy("site")
        .orderBy(unix_date("request_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "site",
        "request_date",
        "requests",
        hll_sketch_estimate("seen").alias("clients"),
        hll_sketch_estimate(hll_union_agg("seen").over(rolling_window)).alias(
            "clients_last_7_days"
        ),
    )


def find_heavy_hitters(request_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find client IPs with at least ``min_share`` of a site's requests. The counts are exact."""
    with_client_ip = request_log.filter(col("client_ip").isNotNull())
    client_counts = checkpoint(
        deduplicate_requests(with_client_ip, "site", "client_ip")
        .groupBy("site", "client_ip")
        .agg(count("*").alias("estimated_requests"))
    )
    site_totals = client_counts.groupBy("site").agg(
        F.sum("estimated_requests").alias("site_requests")
    )
    is_heavy_hitter = col("estimated_requests") >= col("site_requests") * min_share
    return join_lookup(client_counts, site_totals, ["site"]).filter(is_heavy_hitter)


def _request_date() -> Column:
    return utc_date("requested_at").alias("request_date")
