"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one node up front. A single pass over the corpus then counts the
shingles unique to each text: if they fill its prefix, the text cannot match any other. The shingle
sets of the remaining texts are materialized and passed to the grouped prefix join. Rows are
selected in place by row locator, so the text itself is never shuffled.

Shingles are compared by 64-bit fingerprints, and texts by a 64-bit hash and their length.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from opslake.functions.names import unique_column_name
from opslake.llm.frames import TEXT_KEY, stored, text_key
from opslake.llm.places import lookup_by_locator, with_row_locators
from opslake.llm.prefix_join import JaccardThreshold, cluster_similar_sets
from opslake.llm.shingles import shingle_fingerprints, shingle_set
from opslake.llm.unshared import OwnedFingerprints, count_unique_fingerprints
from opslake.operators.joins import join_lookup

_BYTES_PER_WORD = 6


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. A-Z are
    lowercased, and a text with fewer than ``shingle_words`` words forms a single shingle. Texts are
    never truncated.

    A null or blank text has no shingles and no edges. Duplicate rows and rows sharing an id each
    produce an output row. A null id is clustered like any other, but becomes the ``component_id``
    only if the component has no other id. Empty input returns an empty result.
    """
    located_docs = with_row_locators(docs.select("doc_id", "text"))
    row_keys, singletons, clustered = _cluster_texts(
        located_docs, shingle_words, threshold
    )
    labelled = join_lookup(
        clustered.drop("first"), _first_row_per_key(clustered, "root"), ["root"]
    )
    texts = singletons.unionByName(labelled.drop("root"))
    component_id = when(col("n_shingles") > 0, col("first.doc_id")).otherwise(
        col("doc_id")
    )
    clusters = texts.withColumn("first", col("first").dropFields("place"))
    return join_lookup(row_keys, clusters, TEXT_KEY).select(
        "doc_id", col("n_shingles").cast("long"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``cluster_by_jaccard`` cluster, choosing one with the smallest id.

    Documents without words are not clustered and are only deduplicated by id and text. All columns
    are preserved.
    """
    locator_col = unique_column_name(docs, "place")
    located_docs = with_row_locators(docs, locator_col)
    projected = located_docs.select("doc_id", "text", col(locator_col).alias("place"))
    row_keys, singletons, clustered = _cluster_texts(
        projected, shingle_words, threshold
    )
    blank_rows = join_lookup(
        row_keys, clustered.filter("n_shingles = 0"), TEXT_KEY, "left_semi"
    )
    distinct_blanks = blank_rows.groupBy("doc_id", *TEXT_KEY).agg(
        F.min("place").alias("place")
    )
    representatives = _first_row_per_key(
        clustered.filter("n_shingles > 0"), "root"
    ).select("first.place")
    retained = (
        singletons.select("first.place")
        .union(representatives)
        .union(distinct_blanks.select("place"))
    )
    return located_docs.filter(
        lookup_by_locator(locator_col, retained.select("place", lit(1))).isNotNull()
    ).drop(locator_col)


def _cluster_texts(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's id, text key and locator, the singleton texts, and the clustered texts.

    Every text has ``n_shingles`` and its ``first`` row. Clustered texts also have a cluster ``root``.
    """
    jaccard = JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    keyed_docs = docs.select(col("doc_id").cast("long"), *text_key(), "place", "text")
    row_keys = stored(keyed_docs.drop("text"))
    total_bytes = row_keys.agg(F.sum("text_bytes")).first()[0] or 0
    texts = stored(
        _first_row_per_key(
            row_keys.withColumn("first", struct("doc_id", "place")), *TEXT_KEY
        )
        .join(
            _find_singletons(keyed_docs, shingle_words, jaccard, total_bytes),
            TEXT_KEY,
            "left",
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = texts.filter("n_shingles is null").drop("n_shingles")
    # Wrap the lookup in a generator so that the filter does not evaluate it a second time.
    node = explode(
        array(lookup_by_locator("place", candidates.select("first.place", "node")))
    )
    candidate_texts = stored(
        keyed_docs.select(node.alias("node"), "text").filter("node is not null")
    )
    shingle_sets = candidate_texts.select(
        "node", shingle_set("text", shingle_words).alias("set")
    )
    shingle_sets = stored(shingle_sets.select("node", "set.*"))
    clustered = stored(
        candidates.join(
            shingle_sets.select("node", size("shingles").alias("n_shingles")), "node"
        )
        .join(cluster_similar_sets(shingle_sets, jaccard), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return (
        row_keys,
        texts.filter("n_shingles is not null").drop("node"),
        clustered.drop("node"),
    )


def _first_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``first`` struct with the smallest id for each key. Null ids sort last."""
    first_row = min_by("first", struct(isnull("first.doc_id"), "first"))
    return df.groupBy(*keys).agg(first_row.alias("first"))


def _find_singletons(
    keyed_docs: DataFrame,
    shingle_words: int,
    jaccard: JaccardThreshold,
    total_bytes: int,
) -> DataFrame:
    """Return the key and ``n_shingles`` of texts with too many unique shingles to match another."""

    def fingerprint_batch(batch: pa.RecordBatch) -> OwnedFingerprints:
        fingerprints, row_indices = shingle_fingerprints(batch["text"], shingle_words)
        shingle_counts = np.bincount(row_indices, minlength=len(batch))
        return OwnedFingerprints(
            fingerprints,
            row_indices,
            [*(batch[name].to_numpy() for name in TEXT_KEY), shingle_counts],
        )

    owner_schema = "text_hash long, text_bytes int, n_shingles int"
    return (
        count_unique_fingerprints(
            keyed_docs, fingerprint_batch, owner_schema, total_bytes / _BYTES_PER_WORD
        )
        .filter(col("unshared") >= jaccard.prefix_length(col("n_shingles")))
        .drop("unshared")
        .dropDuplicates(TEXT_KEY)
    )
