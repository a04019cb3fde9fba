"""Queries over the API and website request log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslake.functions.times import parse_utc
from opslake.jobs.monitoring import score_firewall
from opslake.operators import edge, edge_cache, limits, traffic
from opslake.operators.firewall import get_firewall_decisions
from opslake.operators.statements import select_latest
from opslake.plans.common import NOW
from opslake.sources.tables import read_table, stream_table
from opslake.storage import make_unique_path
from opslake.streaming.traffic import Throttler, TrafficMetrics

ALLOWED_NETWORKS = (
    "10.0.0.0/17",
    "10.0.1.0/24",
    "10.32.0.0/11",
    "172.16.0.0/12",
    "198.51.100.0/25",
    "203.0.113.7/32",
)
ALLOWED_COUNTRIES = ("IT", "FR", "DE", "ES")


def status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last hour's requests by status code, most frequent first."""
    return traffic.count_statuses(
        _read_request_log(spark, data_dir), timedelta(hours=1), NOW
    )


def recent_request_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests from the last ten minutes, newest first."""
    return traffic.get_recent_requests(
        _read_request_log(spark, data_dir), timedelta(minutes=10), NOW
    )


def newest_firewall_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest firewall decisions, newest first."""
    return select_latest(
        get_firewall_decisions(_read_request_log(spark, data_dir)),
        limits.REQUEST_ORDER,
        limit=20,
    )


def firewall_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked requests with indicators of whether the client is otherwise legitimate."""
    return traffic.get_blocked_requests(_read_request_log(spark, data_dir))


def firewall_block_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the block probability for each firewall decision in the last three days."""
    cutoff = parse_utc("2025-03-29 00:00:00")
    return score_firewall(
        _read_request_log(spark, data_dir),
        cutoff,
        make_unique_path(spark, "firewall-model"),
    )


def api_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, errors, latency and alarms per site and five-minute window."""
    return traffic.compute_request_metrics(_read_request_log(spark, data_dir))


def api_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream traffic metrics per site and minute, dropping requests over ten minutes late."""
    job = TrafficMetrics(spark, make_unique_path(spark, "traffic-metrics"))
    return job.drain(stream_table(spark, data_dir, "request_log")).metrics.read()


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API key's daily usage against its quota, along with its weekly usage."""
    return limits.compute_quota_usage(_read_request_log(spark, data_dir))


def ip_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that would exceed a rate limit of 100 per minute per IP address."""
    return limits.find_rate_limited_requests(_read_request_log(spark, data_dir))


def token_bucket_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's throttling decision at 50 per second per key, with a burst of 100."""
    job = Throttler(spark, make_unique_path(spark, "throttle"))
    return (
        job.drain(stream_table(spark, data_dir, "request_log"))
        .decisions.read()
        .drop("empty_at")
    )


def health_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each health check attempt as healthy if at least three of four endpoints responded."""
    return traffic.evaluate_health_checks(_read_request_log(spark, data_dir))


def client_access_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each client against the network and country allowlists."""
    return edge.evaluate_client_access(
        _read_request_log(spark, data_dir), ALLOWED_NETWORKS, ALLOWED_COUNTRIES
    )


def edge_rewrite_and_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rewrite, cache policy and traffic for each requested path."""
    return edge.build_cache_plan(_read_request_log(spark, data_dir))


def edge_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requests and bytes served from the edge cache per website and hour."""
    web_requests = _read_request_log(spark, data_dir).filter(
        col("site").startswith("web-")
    )
    return edge_cache.summarize_cache_hits(edge_cache.simulate_cache(web_requests))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per site and day."""
    return traffic.compute_daily_latency(_read_request_log(spark, data_dir))


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct IP address counts per site."""
    return traffic.estimate_daily_clients(_read_request_log(spark, data_dir))


def heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that account for at least 1% of a site's requests."""
    return traffic.find_heavy_hitters(_read_request_log(spark, data_dir))


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")
