"""Detects documents that contain benchmark text, allowing small edits and formatting changes."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    size,
    sort_array,
    struct,
)

from opslake.functions.names import unique_column_name
from opslake.llm.frames import TEXT_KEY, stored, text_key
from opslake.llm.qgram_index import NormalisedText, QGramIndex
from opslake.llm.texts import slices, text_udf
from opslake.operators.joins import join_lookup

_LOGGER = logging.getLogger(__name__)
_MATCHES_TYPE = "array<struct<start: long, end: long, item_id: long, edits: long>>"
_MATCH_RESULT_SCHEMA = f"text_hash long, text_bytes int, matches {_MATCHES_TYPE}"


@dataclass(frozen=True)
class MatchRule:
    """Settings for fuzzy matching against benchmark text.

    Case, punctuation and spacing are ignored. Any substring of an item from ``quote_chars`` to
    ``passage_chars`` long can match, at any offset, so partial copies are detected too. Shorter
    items must match in full. A match may have up to ``error_rate`` edits per character; ``q`` caps
    the q-gram length and affects only speed. Items shorter than ``min_chars`` are skipped because
    they would match by chance; ``skipped_items`` lists them.

    Items are broadcast and indexed in blocks with a total length of up to ``block_passages``
    passages. Larger benchmarks require one corpus scan per block.
    """

    passage_chars: int = 100
    error_rate: float = 0.08
    q: int = 10
    min_chars: int = 30
    block_passages: int = 50_000
    quote_chars: int = 80

    def __post_init__(self):
        if not 0 < self.min_chars <= min(self.quote_chars, self.passage_chars):
            raise ValueError(
                "a rule needs 0 < min_chars <= quote_chars and passage_chars"
            )
        if self.q < 1 or not 0 <= self.error_rate < 1:
            raise ValueError("a rule needs q > 0 and 0 <= error_rate < 1")

    def pieces(self, item: str) -> list[str]:
        """Chunk a normalised item to fit the block size, overlapping to keep each passage intact."""
        if len(item) < self.min_chars:
            return []
        chunk_size = self.block_passages * self.passage_chars
        last_start = max(len(item) - chunk_size, 0)
        starts = [
            *range(0, last_start, chunk_size - self.passage_chars + 1),
            last_start,
        ]
        return [item[start : start + chunk_size] for start in starts]

    def index(self, chunks: Sequence[str]) -> QGramIndex:
        """Build a q-gram index over the chunks using this rule's matching settings."""
        match_length_range = (
            min(self.quote_chars, self.passage_chars),
            self.passage_chars,
        )
        return QGramIndex(chunks, self.q, self.error_rate, match_length_range)


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    output_col: str = "matches",
) -> DataFrame:
    """Add ``output_col``, an array of the benchmark matches in each document's full text.

    ``benchmark_df`` has columns ``item_id`` and ``text``. Overlapping matches for the same item are
    merged. Each match has ``start`` and exclusive ``end`` offsets in code points, ``item_id``, and
    the ``edits`` of its best-matching substring. Items with identical text are all reported,
    including those with a null id.

    Null or empty text on either side never matches. Matching depends only on text, so duplicate
    rows get the same result and ids may be null. An empty benchmark produces empty arrays.
    """
    key_col = unique_column_name(docs_df, f"{output_col}_key")
    matches_col = unique_column_name(docs_df, f"{output_col}_found")
    matches_df = _matches_by_text(docs_df, benchmark_df, rule).toDF(
        key_col, matches_col
    )
    joined_df = join_lookup(
        docs_df.withColumn(key_col, struct(*text_key())), matches_df, [key_col], "left"
    )
    return joined_df.withColumn(
        output_col, coalesce(matches_col, array().cast(_MATCHES_TYPE))
    ).drop(key_col, matches_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows for which ``find_benchmark_matches`` finds no match, unchanged.

    The first benchmark block is applied as an inline filter. Each additional block requires a scan
    that keeps only the matching keys, so rows are shuffled only if there are too many keys to
    broadcast.
    """
    blocks = _broadcast_item_blocks(benchmark_df, rule)
    if (first_block := next(blocks, None)) is None:
        return docs_df
    texts_df = docs_df.select(*text_key(), "text")
    key_col = unique_column_name(docs_df, "key")
    if match_dfs := [_search_block(texts_df, block, rule) for block in blocks]:
        matched_keys_df = (
            reduce(DataFrame.union, match_dfs)
            .select(struct(*TEXT_KEY).alias(key_col))
            .distinct()
        )
        keyed_df = docs_df.withColumn(key_col, struct(*text_key()))
        docs_df = join_lookup(keyed_df, matched_keys_df, [key_col], "left_anti").drop(
            key_col
        )
    return docs_df.filter(_is_clean(first_block, rule))


def skipped_items(benchmark_df: DataFrame, rule: MatchRule = MatchRule()) -> DataFrame:
    """Return the benchmark rows skipped for being shorter than the rule's minimum length."""
    return benchmark_df.filter(size(_split_benchmark_item(rule)) == 0)


def _split_benchmark_item(rule: MatchRule) -> Column:
    def split_items(items: pa.Array) -> pa.Array:
        normalised = NormalisedText(items, gap=0).strings()
        return pa.array(map(rule.pieces, normalised), pa.list_(pa.string()))

    return text_udf(split_items, "array<string>")("text")


def _broadcast_item_blocks(
    benchmark_df: DataFrame, rule: MatchRule
) -> Iterator[Broadcast]:
    """Broadcast the benchmark one block of distinct ``(item_id, chunk)`` pairs at a time."""
    chunks = explode_outer(_split_benchmark_item(rule))
    broadcast = benchmark_df.sparkSession.sparkContext.broadcast
    block, block_size, num_skipped = {}, 0, 0
    for item_id, chunk in benchmark_df.select(
        col("item_id").cast("long"), chunks
    ).toLocalIterator():
        if chunk is None:
            num_skipped += 1
            continue
        num_passages = math.ceil(len(chunk) / rule.passage_chars)
        if block_size + num_passages > rule.block_passages:
            yield broadcast(list(block))
            block, block_size = {}, 0
        block[item_id, chunk] = None
        block_size += num_passages
    if num_skipped:
        _LOGGER.warning(
            "%d benchmark items are too short to search; see skipped_items", num_skipped
        )
    if block:
        yield broadcast(list(block))


def _is_clean(block: Broadcast, rule: MatchRule) -> Column:
    """Return a predicate that is true when ``text`` matches no item in the block."""

    def check_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = rule.index([chunk for _, chunk in block.value])
        for texts in batches:
            is_clean = np.ones(len(texts), bool)
            for row_slice in slices(texts):
                is_clean[row_slice.start + index.find(texts[row_slice])[0]] = False
            yield pa.array(is_clean)

    return arrow_udf(check_batches, "boolean")("text")


def _matches_by_text(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the key and matches for each distinct text with at least one match."""
    texts_df = docs_df.select(*text_key(), "text")
    empty_df = texts_df.select(
        *TEXT_KEY, array().cast(_MATCHES_TYPE).alias("matches")
    ).limit(0)
    match_dfs = (
        _search_block(texts_df, block, rule)
        for block in _broadcast_item_blocks(benchmark_df, rule)
    )
    matches_df = reduce(DataFrame.union, match_dfs, empty_df)
    return (
        matches_df.select(
            struct(*TEXT_KEY).alias("key"), explode("matches").alias("match")
        )
        .groupBy("key")
        .agg(sort_array(collect_set("match")))
    )


def _search_block(texts_df: DataFrame, block: Broadcast, rule: MatchRule) -> DataFrame:
    """Search all texts for one block of items, without a shuffle."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, chunks = zip(*block.value)
        index = rule.index(chunks)
        match_type = pa.struct(
            dict.fromkeys(["start", "end", "item_id", "edits"], pa.int64())
        )
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in slices(full_batch["text"])
        ):
            if matches := _merged(index.find(batch["text"]), item_ids):
                match_lists = pa.array(matches.values(), pa.list_(match_type))
                yield batch.select(TEXT_KEY).take(list(matches)).append_column(
                    "matches", match_lists
                )

    matches_df = stored(texts_df.mapInArrow(search, _MATCH_RESULT_SCHEMA))
    block.destroy()
    return matches_df


def _merged(
    occurrences: np.ndarray, item_ids: Sequence[int | None]
) -> dict[int, list[dict]]:
    """Merge overlapping or adjacent matches for each item and group them by text index."""
    matches, last_match = {}, {}
    start_order = np.argsort(occurrences[2], kind="stable")
    for text_idx, chunk_idx, start, end, edits in occurrences.T[start_order].tolist():
        item_id = item_ids[chunk_idx]
        match = last_match.get((text_idx, item_id))
        if match and start <= match["end"]:
            match.update(end=max(match["end"], end), edits=min(match["edits"], edits))
        else:
            last_match[text_idx, item_id] = {
                "start": start,
                "end": end,
                "item_id": item_id,
                "edits": edits,
            }
            matches.setdefault(text_idx, []).append(last_match[text_idx, item_id])
    return matches
