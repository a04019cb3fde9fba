"""A persistent trigram index of object keys, for name searches without an inventory scan.

A posting maps a trigram (three consecutive characters of a lowercased key) to the entry's bucket
and key. Postings are hash-partitioned by trigram and sorted, so each posting list is contiguous.
Because postings include the keys, a search reads only the shortest list among the term's trigrams
and verifies each candidate directly. This is cheaper than intersecting longer lists or looking up
entries. List sizes are stored separately, so the shortest can be chosen without reading the others.

Every entry is also indexed under the empty n-gram. That list serves terms shorter than a trigram
and tells later scans which entries are already indexed, so adding a scan is a single atomic write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    pmod,
    struct,
    when,
)

from opslake.execution import checkpoint, checkpoint_with
from opslake.functions.text import explode_ngrams
from opslake.operators.joins import join_lookup, semi_join
from opslake.operators.shaping import route
from opslake.sinks.tables import Table

NGRAM_LENGTH = 3

_ENTRY_KEY = ["bucket", "object_key"]
_NUM_SHARDS = 32
# Two reserved shards follow the n-gram shards: one for entries and one for posting list sizes.
_ENTRIES, _SIZES = _NUM_SHARDS, _NUM_SHARDS + 1
# Up to this many n-grams are pushed down as an IN filter, which skips unrelated row groups.
_MAX_FILTER_NGRAMS = 200


class SearchIndex:
    """An inverted index of every ``bucket`` and ``object_key`` pair added so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._postings = Table(spark, path, partition_by=["shard"])

    def add(self, listings: DataFrame, batch: str = "") -> None:
        """Index a scan's new entries without rewriting existing postings."""
        entries = listings.select(*_ENTRY_KEY).distinct()
        if self._postings.exists():
            entries = entries.join(self.entries(), _ENTRY_KEY, "left_anti")
        entries = checkpoint(entries.withColumn("lowered", lower("object_key")))
        ngram = explode_ngrams(col("lowered"), lit(NGRAM_LENGTH)).alias("gram")
        ngrams = entries.select(ngram, *_ENTRY_KEY)
        postings = entries.select(lit("").alias("gram"), *_ENTRY_KEY).union(ngrams)
        sizes = ngrams.groupBy("gram").agg(count("*").alias("size"))
        self._postings.append(_partition_postings(postings, sizes), batch)

    def compact(self) -> None:
        """Rewrite all postings as a single batch so that each posting list is contiguous again."""
        sizes, postings = route(self._postings.read(), col("shard") == _SIZES)
        self._postings.replace(_partition_postings(postings, _sum_posting_sizes(sizes)))

    def entries(self) -> DataFrame:
        """Return all indexed entries."""
        return (
            self._postings.read().filter(col("shard") == _ENTRIES).select(*_ENTRY_KEY)
        )

    def summary(self) -> DataFrame:
        """Return the entry count and the minimum and maximum key per bucket and n-gram."""
        postings = self._postings.read().filter(col("shard") < _NUM_SHARDS)
        return postings.groupBy("bucket", "gram").agg(
            count("*").alias("entries"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )

    def search(self, term: str) -> DataFrame:
        """Return the entries whose key contains ``term`` as a literal substring, ignoring case."""
        terms = self.spark.range(1, numPartitions=1).select(lit(term).alias("term"))
        return self.search_all(terms).drop("term")

    def search_all(self, terms: DataFrame) -> DataFrame:
        """Run ``search`` for every distinct ``term`` in one batch. Null terms match nothing."""
        lowered = col("lowered")
        is_short = length(lowered) < NGRAM_LENGTH
        distinct_terms = (
            terms.select("term", lower("term").alias("lowered")).dropna().distinct()
        )
        distinct_terms, metrics = checkpoint_with(
            distinct_terms, short=count_if(is_short)
        )
        short_terms, long_terms = route(distinct_terms, is_short)
        matches = self._by_rarest_gram(long_terms)
        if metrics["short"]:
            substrings = (
                self.entries()
                .select("*", lower("object_key").alias("key"), explode(lit([0, 1, 2])))
                .withColumn("lowered", explode_ngrams(col("key"), col("col")))
            )
            matches = matches.union(
                join_lookup(substrings, short_terms, ["lowered"]).select(
                    *matches.columns
                )
            )
        return matches

    def _by_rarest_gram(self, terms: DataFrame) -> DataFrame:
        ngrams = terms.withColumn(
            "gram", explode_ngrams(col("lowered"), lit(NGRAM_LENGTH))
        )
        sizes = _sum_posting_sizes(self._rows_of(ngrams, lit(_SIZES)))
        ngrams_with_sizes = join_lookup(ngrams, sizes, ["gram"], "left")
        # An unindexed n-gram has a null size, which sorts first, so its term matches nothing.
        rarest = F.min(struct("size", "gram"))["gram"].alias("gram")
        rarest_ngrams = checkpoint(
            ngrams_with_sizes.groupBy("term", "lowered").agg(rarest)
        )
        candidates = join_lookup(
            self._rows_of(rarest_ngrams, _shard_id(col("gram"))),
            rarest_ngrams,
            ["gram"],
        )
        matches = candidates.filter(lower("object_key").contains(col("lowered")))
        return matches.select("term", *_ENTRY_KEY)

    def _rows_of(self, query_ngrams: DataFrame, shard: Column) -> DataFrame:
        """Read the rows for each requested ``gram`` from its ``shard``, pruning other shards."""
        ngrams = query_ngrams.select("gram", shard.alias("shard")).distinct()
        postings = self._postings.read()
        filter_rows = ngrams.take(_MAX_FILTER_NGRAMS + 1)
        if len(filter_rows) <= _MAX_FILTER_NGRAMS:
            in_shards = col("shard").isin([row.shard for row in filter_rows])
            return postings.filter(
                in_shards & col("gram").isin([row.gram for row in filter_rows])
            )
        (shards,) = ngrams.agg(collect_set("shard")).first()
        return semi_join(postings.filter(col("shard").isin(shards)), ngrams, ["gram"])


def _shard_id(ngram: Column) -> Column:
    return when(ngram == "", _ENTRIES).otherwise(pmod(F.hash(ngram), lit(_NUM_SHARDS)))


def _sum_posting_sizes(sizes: DataFrame) -> DataFrame:
    """Sum the per-scan increments to get the total size of each posting list."""
    return sizes.groupBy("gram").agg(F.sum("size").alias("size"))


def _partition_postings(postings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shard and sort postings and sizes. Range partitioning spreads skewed n-grams across tasks."""
    postings = postings.withColumn("shard", _shard_id(col("gram")))
    index_rows = postings.unionByName(
        sizes.withColumn("shard", lit(_SIZES)), allowMissingColumns=True
    )
    return index_rows.orderBy("shard", "gram", *_ENTRY_KEY)
