"""SQL expression helpers for arrays and long strings within a single row."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    floor,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from opslake.operators.skew import json_literal

_FOLD_BLOCK, _FOLD_LEVELS = 128, 2
_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan (e.g. running sum or max) of an integer array, from 0.

    SQL arrays cannot be appended to in place, so this aggregates each block first and recursively
    scans the block totals once. Each element then aggregates only within its own block, regardless
    of the array length.
    """

    def aggregate_slice(
        array: Column, start: Column | int, count: Column | int
    ) -> Column:
        return aggregate(
            F.slice(array, start + 1, count), lit(0), lambda acc, x: merge(acc, x)
        )

    def scan(values: Column, levels: int) -> Column:
        naive_scan = transform(values, lambda _, idx: aggregate_slice(values, 0, idx))
        if not levels:
            return naive_scan

        def compute_prefix(block_prefixes: Column, idx: Column) -> Column:
            block_idx = floor(idx / _FOLD_BLOCK).cast("int")
            offset = idx % _FOLD_BLOCK
            return merge(
                block_prefixes[block_idx], aggregate_slice(values, idx - offset, offset)
            )

        block_starts = sequence(lit(0), size(values), lit(_FOLD_BLOCK))
        block_totals = transform(
            block_starts, lambda start: aggregate_slice(values, start, _FOLD_BLOCK)
        )
        blocked_scan = let(
            let(block_totals, lambda block_totals: scan(block_totals, levels - 1)),
            lambda block_prefixes: transform(
                values, lambda _, idx: compute_prefix(block_prefixes, idx)
            ),
        )
        return when(size(values) > _FOLD_BLOCK, blocked_scan).otherwise(naive_scan)

    return let(values, lambda values: scan(values, _FOLD_LEVELS))


def chunk_text(text: Column) -> Column:
    """Split text into fixed-size chunks for ``chunked_substring``."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` without scanning the text from the beginning."""
    first_chunk = floor(start / _CHUNK_CHARS).cast("int")
    offset = start % _CHUNK_CHARS
    num_chunks = ceil((offset + end - start) / _CHUNK_CHARS).cast("int")
    joined_chunks = array_join(F.slice(chunks, first_chunk + 1, num_chunks), "")
    return substring(joined_chunks, offset + 1, end - start)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(json_literal(records_json, ArrayType(struct_type)))
    )
