"""Allow or block URLs by host and path rules, using a sort-merge range join in pure SQL.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form an interval in sort order. These intervals can nest but never partially overlap. Rules and URLs
are sorted together and scanned with a stack of open intervals: first by host, then by path within
each matched host. Neither side is broadcast, so the rule table can be as large as the URL table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    startswith,
    struct,
    translate,
    when,
    xxhash64,
)

from opslake.execution import checkpoint, checkpoint_with
from opslake.functions.names import unique_column_name
from opslake.operators.joins import join_lookup
from opslake.operators.ordered import previous_non_null, running_sum, scan_in_order

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives the interval's upper bound.
_MAX_KEY_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    broken by longer host and then in favor of ``block``. ``rule`` is the selected rule's host and
    path. If nothing matches, ``rule`` is null and the verdict is ``default``. A null rule path is
    treated as empty, and rules without a host or verdict are ignored.

    All rows are preserved, including duplicates. URLs can be any length; either input may be empty.
    """
    address_col = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "best")
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    keyed_pages = pages.withColumn(
        address_col, struct(host.alias("host"), path.alias("path"))
    )
    best_matches = _best_matching_rules(
        keyed_pages.select(f"{address_col}.*").distinct(), rules
    ).toDF(address_col, match_col)
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    url_columns = {name: col(address_col)[name] for name in ("host", "path")}
    return (
        join_lookup(keyed_pages, best_matches, [address_col], "left")
        .withColumns(
            {**url_columns, "rule": col(match_col)["rule"], "verdict": verdict}
        )
        .drop(address_col, match_col)
    )


def enclosing_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each point, return the ``stack`` of intervals whose key is a prefix of the point's key.

    Both inputs have a string ``key``, which must be unique in ``intervals``. Points also have a
    ``point`` column and intervals a ``value`` column. The result has ``point`` and a ``stack`` of
    values, outermost first. The sorted rows are split into ranges and scanned in parallel, with
    each range starting from the stack at the end of the previous one.
    """
    key = col("key").cast("binary")
    bounds = intervals.select(key.alias("key"), lit(1).alias("step"), "value").union(
        intervals.select(concat(key, lit(_MAX_KEY_SENTINEL)), lit(-1), "value")
    )
    bounds_with_depth = scan_in_order(
        bounds, [], ["key"], {"depth": running_sum(col("step"))}
    )
    interval_starts, metrics = checkpoint_with(
        bounds_with_depth.filter("step = 1"), deepest=F.max("depth")
    )

    events = interval_starts.select(
        "key", "value", "depth", lit(False).alias("is_point")
    ).unionByName(
        points.select(key.alias("key"), "point", lit(True).alias("is_point")),
        allowMissingColumns=True,
    )
    # Stack slot d holds the latest interval opened at depth d, unless that interval has closed.
    slots = {
        f"slot_{depth}": previous_non_null(
            when(col("depth") == depth, struct("key", "value"))
        )
        for depth in range(1, (metrics["deepest"] or 1) + 1)
    }
    stack = F.filter(array(*slots), lambda slot: startswith(col("key"), slot["key"]))
    # Add a tiebreaker for points with the same key so that a hot key can span multiple ranges.
    events = events.withColumn("tie", xxhash64("point"))
    scanned_events = scan_in_order(events, [], ["key", "is_point", "tie"], slots)
    return scanned_events.filter("is_point").select(
        "point", stack["value"].alias("stack")
    )


def _best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched address and its highest-priority rule as two struct columns."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    priority = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        (col("verdict") == "block").alias("blocks"),
        "verdict",
        concat(host, path).alias("rule"),
    )
    rules = checkpoint(
        rules.filter("host != '' and verdict is not null")
        .groupBy(_reversed_host_key(host).alias("host_key"), path.alias("prefix"))
        .agg(F.max(priority).alias("value"))
    )
    host_stacks = enclosing_intervals(
        checkpoint(addresses).select(
            _reversed_host_key(col("host")).alias("key"),
            struct("host", "path").alias("point"),
        ),
        rules.select("host_key")
        .distinct()
        .selectExpr("host_key as key", "host_key as value"),
    )
    host_matches = checkpoint(
        host_stacks.select("point", explode("stack").alias("host_key"))
    )
    path_stacks = enclosing_intervals(
        host_matches.select(
            concat_ws("#", "host_key", "point.path").alias("key"), "point"
        ),
        rules.select(concat_ws("#", "host_key", "prefix").alias("key"), "value"),
    )
    rule_matches = path_stacks.select("point", explode("stack").alias("rule"))
    return rule_matches.groupBy("point").agg(F.max("rule"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def _reversed_host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``.

    The trailing dot ensures that a prefix only matches whole labels.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
