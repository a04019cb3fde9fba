"""Computes digests of lists that may be too large for a single column value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_join, collect_list, expr, lead, lit, sort_array


def compute_list_digests(
    df: DataFrame, key_col: str, value_col: str, chunk_size: int = 1000
) -> DataFrame:
    """Return each key with the hex ``sha256`` of its sorted, comma-joined ``value_col`` integers.

    Long lists are sorted in ascending order and serialised in chunks across many tasks. Only the
    hashing, which cannot be parallelised, runs in a single task per key. That task holds one batch
    of chunks in memory at a time.
    """
    pairs_df = df.select(key_col, value_col).toDF("key", "number")
    sorted_pairs_df = pairs_df.repartitionByRange("key", "number").sortWithinPartitions(
        "key", "number"
    )
    chunk_id = expr(f"monotonically_increasing_id() div {chunk_size:d}")
    text = array_join(sort_array(collect_list("number")).cast("array<string>"), ",")
    chunks_df = (
        sorted_pairs_df.withColumn("chunk", chunk_id)
        .groupBy("key", "chunk")
        .agg(text.cast("binary").alias("text"))
    )
    is_last = lead("chunk").over(Window.partitionBy("key").orderBy("chunk")).isNull()

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for text, is_last in zip(
                batch["text"].to_pylist(), batch["is_last"].to_pylist()
            ):
                hasher.update(text if is_last else text + b",")
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            keys = batch["key"].filter(batch["is_last"])
            yield pa.record_batch(
                {"key": keys, "sha256": pa.array(digests, pa.string())}
            )

    partitioned_df = chunks_df.repartition("key").withColumn("is_last", is_last)
    sorted_chunks_df = partitioned_df.sortWithinPartitions("key", "chunk")
    schema = chunks_df.select("key", lit("").alias("sha256")).schema
    return sorted_chunks_df.mapInArrow(hash_chunks, schema).toDF(key_col, "sha256")
