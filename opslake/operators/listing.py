"""Process listing and search requests in bulk, without cross joining requests and objects.

Duplicate requests are evaluated once. Objects are matched to requests with an equi-join: on an
enclosing folder for a listing, and on an n-gram of the object key for a search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    size,
    struct,
)

from opslake.execution import checkpoint
from opslake.functions.paths import enclosing_folders
from opslake.functions.text import explode_ngrams
from opslake.operators.calls import MAX_SEARCH_LIMIT
from opslake.operators.inventory import filter_to_latest_scan
from opslake.operators.joins import Lookup, join_lookup, semi_join
from opslake.operators.keys import distinct_top_candidates, top_list_by_key

MAX_LISTED_KEYS = 100

# Up to this many names, testing each against every key is cheaper than exploding keys into n-grams.
MAX_CROSS_JOIN_NAMES = 100
_MAX_ANCHOR_LENGTH = 32


def list_objects(
    requests: DataFrame, listings: DataFrame, max_keys: int = MAX_LISTED_KEYS
) -> DataFrame:
    """List the first ``max_keys`` current objects by key per request (``bucket``, ``prefix``)."""
    storage_class = coalesce("storage_class", lit("STANDARD")).alias("storage_class")
    objects = _filter_by_prefixes(requests, listings, storage_class)
    top_n_args = ["bucket", "prefix"], ["object_key"], max_keys
    results = top_list_by_key(
        distinct_top_candidates(objects, *top_n_args), *top_n_args
    )
    return join_lookup(requests, results, ["bucket", "prefix"]).select(
        *requests.columns, inline("entries"), size("entries").alias("object_count")
    )


def list_blobs(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """List all current blobs under each requested ``bucket`` and ``prefix``, with their count."""
    blob_type = coalesce("blob_type", lit("BlockBlob")).alias("blob_type")
    blobs = checkpoint(
        _filter_by_prefixes(requests, listings, "content_type", blob_type).distinct()
    )
    counts = blobs.groupBy("bucket", "prefix").agg(count("*").alias("blob_count"))
    blobs_with_counts = join_lookup(blobs, counts, ["bucket", "prefix"])
    return blobs_with_counts.withColumnRenamed("object_key", "blob_name")


def name_contains(key: Column | str, substring: str) -> Column:
    """Return whether the key contains the literal ``substring``, ignoring case."""
    return lower(key).contains(substring.lower())


def search_names(
    requests: DataFrame,
    inventory: DataFrame,
    max_cross_join_names: int = MAX_CROSS_JOIN_NAMES,
) -> DataFrame:
    """Add the matching ``entries``, in key order, to each request (``search_name``, ``limit``)."""
    names = requests.select("search_name").distinct()
    collected_names = [row.search_name for row in names.take(max_cross_join_names + 1)]
    normalized = inventory.withColumn("_key", lower("object_key"))
    key = col("_key")
    if len(collected_names) <= max_cross_join_names:
        matched_names = F.filter(
            lit(collected_names).cast("array<string>"), lambda name: key.contains(name)
        )
        matches = normalized.withColumn("search_name", explode(matched_names))
    else:
        matches = _find_candidates_by_anchor(normalized, names).filter(
            key.contains(col("search_name"))
        )
    results = top_list_by_key(
        matches.select("search_name", *inventory.columns),
        ["search_name"],
        ["object_key", "bucket"],
        MAX_SEARCH_LIMIT,
    )
    joined = join_lookup(requests, results, ["search_name"], "left")
    return joined.withColumn("entries", F.slice("entries", 1, col("limit")))


def _filter_by_prefixes(
    requests: DataFrame, listings: DataFrame, *columns: Column | str
) -> DataFrame:
    prefix = explode(enclosing_folders(col("object_key"))).alias("prefix")
    objects_by_prefix = filter_to_latest_scan(listings).select(
        "bucket", prefix, "object_key", "size_bytes", "last_modified", *columns
    )
    return semi_join(objects_by_prefix, requests, ["bucket", "prefix"])


def _find_candidates_by_anchor(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each entry with the names whose *anchor* occurs in its key, with no false negatives.

    A name's anchor is its n-gram shared by the fewest other names. Anchor lengths are powers of
    two, so keys only need to be exploded into a handful of n-gram sizes.
    """
    power_of_two = F.pow(2, F.length(F.bin(F.length("search_name"))) - 1)
    length = least(power_of_two, lit(_MAX_ANCHOR_LENGTH)).cast("int")
    ngrams = checkpoint(
        names.withColumn("_anchor", explode_ngrams(col("search_name"), length))
    )
    ngrams_with_counts = join_lookup(
        ngrams, ngrams.groupBy("_anchor").count(), ["_anchor"]
    )
    rarest = F.min(struct("count", "_anchor"))["_anchor"].alias("_anchor")
    anchors = Lookup(
        ngrams_with_counts.groupBy("search_name").agg(rarest),
        lengths=bit_or(F.length("_anchor")),
    )
    length_mask = anchors.figures["lengths"]
    lengths = [
        1 << bit for bit in range(length_mask.bit_length()) if length_mask >> bit & 1
    ]
    exploded = entries.withColumn("_length", explode(lit(lengths)))
    return anchors.onto(
        exploded.withColumn("_anchor", explode_ngrams(col("_key"), col("_length"))),
        ["_anchor"],
    )
