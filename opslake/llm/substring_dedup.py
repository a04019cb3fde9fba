"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Each sliding window of words has an anchor (its minimizer): the smallest fingerprint among its word
n-grams. The corpus is split into passages of consecutive windows that share an anchor, and passages
are hash-partitioned by anchor into reference blocks. Identical windows have identical anchors, so
parsing a passage against its own block is equivalent to parsing it against every block.

A passage with a unique anchor cannot match and is filtered out before the shuffle. All others are
parsed, including duplicates. Factors that continue across passage boundaries are then merged, and
words are removed only when a factor identifies their source.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    octet_length,
    sort_array,
    struct,
)

from opslake.functions.names import unique_column_name
from opslake.llm.arrays import (
    spans_to_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_fingerprints,
    runs,
    struct_array,
    window_fingerprints,
)
from opslake.llm.frames import block_count, hash_block_id, stored
from opslake.llm.lempel_ziv import find_long_factors
from opslake.llm.texts import WHITESPACE_PATTERN, WordBatch, slices, text_udf
from opslake.llm.unshared import OwnedFingerprints, count_unique_fingerprints
from opslake.operators.joins import Lookup
from opslake.operators.skew import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING

_DOCUMENT_KEY = ["place", "variant"]
_SOURCE_KEY = ["source_place", "source_variant"]
_WINDOW_RANGE_SCHEMA = "place long, variant int, first int, windows int"
_PASSAGE_SCHEMA = "anchor long, place long, variant int, first int, passage binary"
# Each row is either a factor or an unresolved window represented as a passage.
_PARSED_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, length int, source_place long, source_variant int, shift int"
)
_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string"

_MAX_LOCATOR = 2**63 - 1
_MAX_PASSAGE_WINDOWS = 64
_PASSAGES_PER_BLOCK = 25_000
_BYTES_PER_PASSAGE = 20


def remove_duplicate_substrings(
    docs_df: DataFrame, window: int = 50, output: str = "deduplicated"
) -> DataFrame:
    """Add a struct column ``output`` containing each text with duplicate passages removed.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either
    in a document with a smaller id or in the same document. Words are split on ASCII whitespace and
    compared by 64-bit fingerprint. The fields are ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word offsets, end exclusive), and the ``kept`` words joined by single spaces. The
    spans are the union of the ``factors``, each of which repeats the words of document ``source_id``
    starting at ``source_start``. The source is an earlier occurrence, but not always the first.

    Null or blank texts have no words, and long texts are never truncated. Rows with the same id and
    text are treated as one document and get the same result. Different texts sharing an id are
    ordered by hash, and null ids sort last. Empty input produces an empty result.
    """
    keyed_df = docs_df.select(*_document_key(), "text")
    literals_df = stored(_collect_literals(_unique_window_ranges(keyed_df, window)))
    passages_df = stored(
        _candidate_passages(keyed_df.join(literals_df, _DOCUMENT_KEY, "left"), window)
    )
    key_col = unique_column_name(docs_df, f"{output}_key")
    factors_col = unique_column_name(docs_df, f"{output}_factors")
    factors_df = stored(_merge_adjacent_factors(_factors(passages_df, window))).toDF(
        key_col, factors_col
    )
    deduplicated = text_udf(_remove_spans, _RESULT_SCHEMA)(
        "text", f"{factors_col}.start", f"{factors_col}.end"
    )
    return (
        docs_df.withColumn(key_col, struct(*_document_key()))
        .join(factors_df, key_col, "left")
        .withColumn(
            output, deduplicated.withField("factors", coalesce(factors_col, array()))
        )
        .drop(key_col, factors_col)
    )


def _document_key() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_LOCATOR))
    return [doc_id.alias("place"), F.hash("text").alias("variant")]


def _collect_literals(ranges_df: DataFrame) -> DataFrame:
    """Collect each document's window ranges into ``literals``, packing each into one integer."""
    packed_range = col("first").cast("long") * _MAX_PASSAGE_WINDOWS + col("windows") - 1
    by_document = ranges_df.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
    return by_document.agg(sort_array(collect_list(packed_range)).alias("literals"))


def _unpack(literals: pa.Array, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-level start word index and the window count of each packed range."""
    first_word, extra_windows = np.divmod(
        literals.flatten().to_numpy(), _MAX_PASSAGE_WINDOWS
    )
    doc_indices = parent_indices(pc.list_value_length(literals).fill_null(0).to_numpy())
    return words.offsets[doc_indices] + first_word, extra_windows + 1


def _window_starts(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and the text index of each window in a batch."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.offsets[:-1], window_counts), parent_indices(
        window_counts
    )


def _split_passages(
    batch: pa.RecordBatch, words: WordBatch, window: int, by_occurrence: bool = False
) -> pa.RecordBatch:
    """Return the ``anchor``, window range and batch-level start ``word`` index of each passage.

    With ``by_occurrence``, also split where the anchor moves to a later copy of the same n-gram.
    """
    ngram_size = max(1, 2 * window // 5)
    ngram_hashes = window_fingerprints(words.prints(), ngram_size)
    rolling_min = ngram_hashes
    covered_words = ngram_size
    while covered_words < window:
        step = min(covered_words - ngram_size + 1, window - covered_words)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered_words = covered_words + step
    starts, window_docs = _window_starts(words, window)
    anchors = rolling_min[starts]
    # Cap the passage length: in periodic text, any number of windows can share an anchor.
    segment_ids = (
        concat_ranges(0, runs(window_docs, anchors)[1]) // _MAX_PASSAGE_WINDOWS
    )
    if by_occurrence:
        segment_ids += lengths_to_offsets(ngram_hashes[starts] == anchors)[:-1]
    run_starts, window_counts = runs(window_docs, anchors, segment_ids)
    passage_starts = starts[run_starts]
    passage_docs = window_docs[run_starts]
    return pa.record_batch(
        {
            "anchor": anchors[run_starts].view(np.int64),
            **{name: batch[name].take(passage_docs) for name in _DOCUMENT_KEY},
            "first": (passage_starts - words.offsets[passage_docs]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "word": passage_starts,
        }
    )


def _unique_window_ranges(keyed_df: DataFrame, window: int) -> DataFrame:
    """Return the window ranges of passages whose anchor occurs only once in the corpus."""

    def extract_fingerprints(batch: pa.RecordBatch) -> OwnedFingerprints:
        passages = _split_passages(
            batch, WordBatch(batch["text"]), window, by_occurrence=True
        )
        anchors, *range_columns, _word = (
            column.to_numpy() for column in passages.columns
        )
        # Minimizers are not uniformly distributed, so rehash them before bucketing.
        return OwnedFingerprints(
            window_fingerprints(anchors, 1), np.arange(len(anchors)), range_columns
        )

    total_bytes = keyed_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return count_unique_fingerprints(
        keyed_df,
        extract_fingerprints,
        _WINDOW_RANGE_SCHEMA,
        total_bytes / _BYTES_PER_PASSAGE,
    )


def _candidate_passages(docs_df: DataFrame, window: int) -> DataFrame:
    """Return the passages that are not in their document's ``literals``, along with their text."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in slices(input_batch["text"])
        ):
            words = WordBatch(batch["text"])
            passages = _split_passages(batch, words, window)
            is_candidate = np.ones(len(words.starts), bool)
            is_candidate[_unpack(batch["literals"], words)[0]] = False
            passages = passages.filter(is_candidate[passages["word"].to_numpy()])
            starts = passages["word"].to_numpy()
            window_counts = passages["windows"].to_numpy()
            texts = pa.array(
                words.passages(starts, starts + window_counts + window - 2), pa.binary()
            )
            yield passages.drop_columns(["word", "windows"]).append_column(
                "passage", texts
            )

    return docs_df.mapInArrow(extract_passages, _PASSAGE_SCHEMA)


def _factors(passages_df: DataFrame, window: int) -> DataFrame:
    """Compute factors covering every window that also occurs earlier.

    ``passages_df`` must be materialised with ``stored``. Hot anchors are salted across several
    blocks to handle skew. The first occurrence of each of their windows in a block is parsed again
    in the next round, using its own fingerprint as the anchor. Each round therefore divides the
    number of copies of a window by the maximum group size.
    """
    spark = passages_df.sparkSession
    max_group_rows = max(
        int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))), 2
    )
    parallelism = spark.sparkContext.defaultParallelism
    factor_dfs = []
    while True:
        salt_counts_df = passages_df.groupBy("anchor").agg(
            ceil(count("*") / max_group_rows).alias("parts")
        )
        hot_anchors = Lookup(salt_counts_df.filter("parts > 1"))
        num_blocks = max(
            block_count(passages_df.count(), _PASSAGES_PER_BLOCK), parallelism
        )
        indexed_df = passages_df.withColumn("row", col("_metadata.row_index"))
        salt = hash_block_id(col("parts"), "place", "row")
        partitioned_df = hot_anchors.onto(indexed_df, ["anchor"], "left").select(
            hash_block_id(num_blocks, "anchor", salt).alias("block"),
            isnotnull("parts").alias("is_hot"),
            *(*_DOCUMENT_KEY, "first", "passage"),
        )
        parsed_df = partitioned_df.groupBy("block").applyInArrow(
            lambda block: _parse(block, window), _PARSED_SCHEMA
        )
        if hot_anchors.is_empty:
            return reduce(DataFrame.union, factor_dfs, parsed_df)
        parsed_df = stored(parsed_df)
        factor_dfs.append(parsed_df.filter(isnotnull("length")))
        passages_df = parsed_df.filter(isnotnull("anchor"))


def _parse(block: pa.Table, window: int) -> pa.Table:
    """Return a reference block's factors, plus the hot-anchor windows that no factor covers."""
    sort_keys = [*_DOCUMENT_KEY, "first"]
    block = block.sort_by([(name, "ascending") for name in sort_keys])
    # Deduplicate rows so that a repeated document cannot match itself.
    block = block.take(runs(*(block[name].to_numpy() for name in sort_keys))[0])
    words = WordBatch(block["passage"].combine_chunks())
    fingerprints = words.prints()
    word_rows = parent_indices(words.counts)
    factor_starts, factor_ends, source_starts = find_long_factors(
        fingerprints, words.counts, window
    )

    def locate_words(word_indices: np.ndarray) -> dict[str, np.ndarray]:
        columns = {
            name: block[name].to_numpy()[word_rows[word_indices]] for name in sort_keys
        }
        columns["first"] += (
            word_indices - words.offsets[word_rows[word_indices]]
        ).astype(np.int32)
        return columns

    starts, window_rows = _window_starts(words, window)
    starts = starts[block["is_hot"].to_numpy()[window_rows]]
    starts = starts[
        ~spans_to_mask(factor_starts, factor_ends - window + 1, len(fingerprints))[
            starts
        ]
    ]
    unresolved_windows = {
        "anchor": row_fingerprints(
            *(fingerprints[starts + offset] for offset in range(window))
        ).view(np.int64),
        **locate_words(starts),
        "passage": pa.array(words.passages(starts, starts + window - 1), pa.binary()),
    }
    duplicate = locate_words(factor_starts)
    source = locate_words(source_starts)
    factors = {
        **duplicate,
        "length": (factor_ends - factor_starts).astype(np.int32),
        **{f"source_{name}": source[name] for name in _DOCUMENT_KEY},
        "shift": source["first"] - duplicate["first"],
    }
    return pa.concat_tables(
        [pa.table(unresolved_windows), pa.table(factors)], promote_options="default"
    )


def _merge_adjacent_factors(factors_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping factors of the same match and collect them by document key."""
    match_keys = [*_DOCUMENT_KEY, *_SOURCE_KEY, "shift"]
    end = col("first") + col("length")
    window_spec = Window.partitionBy(*match_keys).orderBy("first")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = struct(
        "start",
        "end",
        nullif("source_place", lit(_MAX_LOCATOR)).alias("source_id"),
        (col("start") + col("shift")).alias("source_start"),
    )
    return (
        factors_df.select(*match_keys, "first", "length")
        .repartition(*_DOCUMENT_KEY)
        .withColumn("after_gap", col("first") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(window_spec))
        .groupBy(*match_keys, "gaps")
        .agg(
            F.min("first").cast("long").alias("start"),
            F.max(end).cast("long").alias("end"),
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(factor)).alias("factors"))
        .select(struct(*_DOCUMENT_KEY).alias("key"), "factors")
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the word spans defined by ``starts`` and ``ends`` from each text."""
    words = WordBatch(texts)
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    bounds = (base_offsets + bound.flatten().to_numpy() for bound in (starts, ends))
    is_removed = spans_to_mask(*bounds, len(words.starts))

    word_docs = parent_indices(words.counts)
    run_starts, run_lengths = runs(word_docs, is_removed)
    run_docs = word_docs[run_starts]
    is_removed_run = is_removed[run_starts]
    segments = words.passages(
        run_starts[~is_removed_run], (run_starts + run_lengths - 1)[~is_removed_run]
    )
    bounds = lengths_to_offsets(
        np.bincount(run_docs[~is_removed_run], minlength=len(texts))
    ).tolist()
    deduplicated_texts = [
        b" ".join(b" ".join(segments[lo:hi]).split())
        for lo, hi in zip(bounds, bounds[1:])
    ]
    span_starts = (run_starts - words.offsets[run_docs])[is_removed_run]
    return struct_array(
        n_words=words.counts,
        n_removed=np.bincount(word_docs[is_removed], minlength=len(texts)),
        spans=list_array(
            np.bincount(run_docs[is_removed_run], minlength=len(texts)),
            struct_array(
                start=span_starts, end=span_starts + run_lengths[is_removed_run]
            ),
        ),
        kept=pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
    )
