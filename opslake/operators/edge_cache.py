"""Simulate a TTL-based edge cache over the request log to classify hits and misses.

Each cache fill for a path depends on the previous one, so fills require a sequential scan. There is
at most one fill per TTL, so hot paths can be downsampled: the scan reads one row per minute, and
only the first and last request of a high-traffic minute. If an entry expires between those two, the
fill time is estimated and the next pass reads that minute in full. A pass with no estimates is
exact. All requests are then matched to the fills in their time bucket with a salted join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    exists,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    substring_index,
    unix_micros,
    when,
)

from opslake.execution import checkpoint, checkpoint_with, flat_map_rows
from opslake.functions.conditions import any_of, first_matching_case, holds
from opslake.functions.times import MICROS_PER_SECOND, floor_to_multiple, period_start
from opslake.operators import edge
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.traffic import deduplicate_requests

_CACHE_KEYS = ["site", "path", "lifetime"]
_MINUTE_MICROS = 60 * MICROS_PER_SECOND


@dataclass(frozen=True)
class CacheTtlPolicy:
    """Cache TTLs in seconds, with a longer TTL for assets matched by prefix or extension."""

    default_seconds: int = edge.DEFAULT_TTL_SECONDS
    asset_seconds: int = edge.CACHED_TTL_SECONDS
    asset_prefixes: Sequence[str] = (edge.STATIC_PREFIX,)
    asset_extensions: Sequence[str] = tuple(chain(*edge.CACHED_EXTENSIONS.values()))

    def __post_init__(self):
        if min(self.default_seconds, self.asset_seconds) < 1:
            raise ValueError("a lifetime is at least one second")

    def seconds_of(self, path: Column) -> Column:
        """Return the TTL for a path. Extensions are case-insensitive; prefixes are not."""
        has_asset_ext = any_of(
            lower(path).endswith(f".{ext}") for ext in self.asset_extensions
        )
        is_asset = has_asset_ext | any_of(map(path.startswith, self.asset_prefixes))
        return when(is_asset, self.asset_seconds).otherwise(self.default_seconds)


def simulate_cache(
    request_log: DataFrame,
    ttl_policy: CacheTtlPolicy = CacheTtlPolicy(),
    downsample_threshold: int = 256,
) -> DataFrame:
    """Label each distinct GET request with an ``outcome``: hit, miss or stored (a cached miss).

    The cache starts empty, has no size limit and ignores query strings. Only misses with status 200
    are cached, and hits do not refresh the TTL. ``downsample_threshold`` only affects performance.
    """
    path = substring_index("uri", "?", 1)
    http_gets = request_log.filter((col("http_method") == "GET") & isnotnull("uri"))
    requests = checkpoint(
        deduplicate_requests(
            http_gets,
            *("site", "requested_at", "status_code", "response_bytes"),
            path.alias("path"),
            (ttl_policy.seconds_of(path).cast("long") * MICROS_PER_SECOND).alias(
                "lifetime"
            ),
        )
    )
    ttl = col("lifetime")
    timestamp = unix_micros("requested_at")
    sort_key = struct(timestamp.alias("at"), "request_id")
    cacheable = requests.filter(col("status_code") == "200").withColumn("at", timestamp)
    fills = _find_cache_fills(cacheable, downsample_threshold)

    # Time buckets are one TTL wide, so a cache entry can overlap two of them.
    time_bucket = floor_to_multiple(col("at"), ttl)
    fills_by_bucket = (
        fills.withColumn("span", explode(array(time_bucket, time_bucket + ttl)))
        .groupBy(*_CACHE_KEYS, "span")
        .agg(collect_list(struct("at", "request_id")).alias("copies"))
    )
    bucketed_requests = requests.withColumn("span", floor_to_multiple(timestamp, ttl))
    cases = {
        "hit": exists(
            "copies", lambda fill: (fill < sort_key) & (timestamp < fill["at"] + ttl)
        ),
        "stored": array_contains("copies", sort_key),
    }
    joined = join_lookup(
        bucketed_requests, fills_by_bucket, [*_CACHE_KEYS, "span"], "left"
    )
    outcome = first_matching_case(cases, "miss").alias("outcome")
    return joined.select(*requests.drop("lifetime").columns, outcome)


def summarize_cache_hits(outcomes: DataFrame, period_seconds: int = 3600) -> DataFrame:
    """Aggregate hits, misses, fills and bytes served from cache and origin per site and period."""
    is_hit = col("outcome") == "hit"
    size = coalesce("response_bytes", lit(0))
    start = period_start("requested_at", period_seconds).alias("period_start")
    return outcomes.groupBy("site", start).agg(
        count_if(is_hit).alias("hits"),
        count_if(~is_hit).alias("misses"),
        count_if(col("outcome") == "stored").alias("copies_stored"),
        F.sum(when(is_hit, size).otherwise(0)).alias("hit_bytes"),
        F.sum(when(is_hit, 0).otherwise(size)).alias("origin_bytes"),
    )


def _group_by_minute(cacheable: DataFrame) -> DataFrame:
    """Collect sorted ``requests`` per path and minute, keeping the first at each timestamp."""
    minute_keys = [*_CACHE_KEYS, "minute"]
    # Equal timestamps fall in the same minute, so the window and groupBy can share one shuffle.
    window = Window.partitionBy(*minute_keys).orderBy(
        "at", asc_nulls_last("request_id")
    )
    is_first = (row_number().over(window) == 1) | (lag("at").over(window) < col("at"))
    return (
        cacheable.withColumn("minute", floor_to_multiple(col("at"), _MINUTE_MICROS))
        .withColumn("is_first", is_first)
        .filter("is_first")
        .groupBy(*minute_keys)
        .agg(sort_array(collect_list(array("at", "request_id"))).alias("requests"))
    )


def _find_cache_fills(cacheable: DataFrame, downsample_threshold: int) -> DataFrame:
    """Return the ``cacheable`` requests that miss the cache and therefore fill it."""
    requests = col("requests")
    is_complete = col("is_whole")
    minutes = _group_by_minute(cacheable).withColumn(
        "is_whole", F.size(requests) <= downsample_threshold
    )
    sampled = when(is_complete, requests).otherwise(
        array(requests[0], element_at(requests, -1))
    )
    input_columns = ["of_path", "shown", "is_whole"]
    resolved_fills = []
    while True:
        minutes = checkpoint(minutes)
        steps = minutes.select(
            *_CACHE_KEYS, "minute", sampled.alias("shown"), is_complete
        )
        steps = steps.repartition(*_CACHE_KEYS).sortWithinPartitions(
            *_CACHE_KEYS, "minute"
        )
        steps = steps.withColumn("of_path", struct(*_CACHE_KEYS))
        fills = flat_map_rows(
            steps, input_columns, _CacheSimulator().step, "at bigint, request_id bigint"
        )
        fills, metrics = checkpoint_with(fills, guesses=count_if(isnull("request_id")))
        if not metrics["guesses"]:
            return reduce(DataFrame.unionByName, resolved_fills, fills)
        estimated = (
            fills.filter(isnull("request_id")).groupBy(*_CACHE_KEYS, "minute").count()
        )
        unresolved_keys = Lookup(estimated.select(*_CACHE_KEYS).distinct())
        resolved_fills.append(unresolved_keys.onto(fills, _CACHE_KEYS, "left_anti"))
        pending = unresolved_keys.onto(minutes, _CACHE_KEYS, "left_semi").join(
            estimated, [*_CACHE_KEYS, "minute"], "left"
        )
        minutes = pending.withColumn(
            "is_whole", is_complete | holds(col("count") > 0)
        ).drop("count")


class _CacheSimulator:
    """Track cache expiry across rows, which must be sorted by cache key and minute."""

    def __init__(self):
        self._path, self._expiry = None, 0

    def step(
        self, cache_key: dict, requests: list[list[int]], is_complete: bool
    ) -> Iterator[tuple]:
        """Yield the timestamp and request ID of each cache fill; estimated fills have no ID."""
        if cache_key != self._path:
            self._path, self._expiry = cache_key, requests[0][0]
        for i, (timestamp, request_id) in enumerate(requests):
            while self._expiry <= timestamp:
                fill = (
                    (timestamp, request_id)
                    if is_complete or not i
                    else (self._expiry, None)
                )
                yield fill
                self._expiry = fill[0] + cache_key["lifetime"]
