"""CDN edge rules for client access control and cache TTLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    substring_index,
    upper,
    when,
)

from opslake.functions.conditions import first_matching_case
from opslake.functions.paths import extension
from opslake.functions.times import SECONDS_PER_DAY
from opslake.functions.web import ipv4_number, longest_prefix_match, origin_path
from opslake.operators.traffic import deduplicate_requests

# File extensions per cache class, in order of rule precedence.
CACHED_EXTENSIONS = {
    "code_font": ["css", "js", "woff", "woff2", "ttf", "eot"],
    "image": ["jpg", "jpeg", "png", "gif", "svg", "ico"],
}
STATIC_PREFIX = "/static/"
DEFAULT_TTL_SECONDS = 3600
CACHED_TTL_SECONDS = SECONDS_PER_DAY
STATIC_MAX_TTL_SECONDS = 365 * SECONDS_PER_DAY


def evaluate_client_access(
    request_log: DataFrame,
    networks: Sequence[str],
    countries: Sequence[str],
    deny_countries: bool = False,
) -> DataFrame:
    """Return the request count and an ``allowed`` flag per client IP and country.

    A client is allowed if its IP is in one of the CIDR ``networks`` and its country is permitted.
    ``countries`` is an allowlist, or a denylist if ``deny_countries`` is set.
    """
    requests = deduplicate_requests(request_log, "client_ip", "country")
    clients = requests.groupBy(
        coalesce("client_ip", lit("")).alias("client_ip"),
        coalesce(upper("country"), lit("")).alias("country"),
    ).agg(count("*").alias("requests"))
    is_listed = col("country").isin([code.upper() for code in countries])
    return (
        clients.withColumn("number", ipv4_number(col("client_ip")))
        .withColumn("network", longest_prefix_match(col("number"), networks))
        .withColumn("country_allowed", ~is_listed if deny_countries else is_listed)
        .withColumn("allowed", col("network").isNotNull() & col("country_allowed"))
        .drop("number")
    )


def build_cache_plan(request_log: DataFrame) -> DataFrame:
    """Return the origin path, cache class, TTLs and traffic totals per site and requested path."""
    path = col("path")
    requests = deduplicate_requests(
        request_log.filter(col("uri").isNotNull()),
        "site",
        substring_index("uri", "?", 1).alias("path"),
        coalesce("response_bytes", lit(0)).alias("response_bytes"),
    )
    path_totals = requests.groupBy("site", path).agg(
        count("*").alias("requests"), F.sum("response_bytes").alias("response_bytes")
    )
    is_static = path.startswith(STATIC_PREFIX)
    extension_cases = {
        name: extension(path).isin(exts) for name, exts in CACHED_EXTENSIONS.items()
    }
    cache_class = first_matching_case(
        {**extension_cases, "static_path": is_static}, otherwise="default"
    )
    ttl = when(col("cache_class") == "default", DEFAULT_TTL_SECONDS).otherwise(
        CACHED_TTL_SECONDS
    )
    max_ttl = when(is_static, STATIC_MAX_TTL_SECONDS).otherwise(CACHED_TTL_SECONDS)
    return path_totals.withColumn("cache_class", cache_class).select(
        "site",
        path,
        origin_path(path).alias("origin_path"),
        "cache_class",
        ttl.alias("ttl_seconds"),
        max_ttl.alias("max_ttl_seconds"),
        "requests",
        "response_bytes",
    )
