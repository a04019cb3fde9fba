"""Exact top-k search by integer inner product, using a bit-sliced index.

The index and the queries are both partitioned into blocks of bounded size. Each pair of blocks (a
tile) is one unit of work that yields at most ``k`` rows per query, and Spark merges these partial
results. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    forall,
    isnotnull,
    row_number,
    struct,
    transform,
)

from opslake.llm import bit_slices
from opslake.llm.arrays import parent_indices, concat_ranges
from opslake.llm.frames import block_count, hash_block_id, explode_block_ids, stored


def quantise(embeddings_df: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings_df.filter(is_finite & isnotnull("vec_id"))
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_index(vectors_df: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build and materialise a bit-sliced index with about ``block_rows`` quantised vectors per row."""

    def build_index_block(rows):
        rows = rows.sort_by("vec_id")
        matrix = _to_matrix(rows["vector"].combine_chunks())
        block = {
            "ids": rows["vec_id"].to_numpy(),
            "dimensions": matrix.shape[1],
            "longest": _longest(matrix),
            "slices": bit_slices.to_bit_slices(matrix.T).tobytes(),
        }
        return pa.Table.from_pylist([block]).add_column(0, "block", rows["block"][:1])

    num_blocks = block_count(vectors_df.count(), block_rows)
    partitioned_df = vectors_df.select(
        hash_block_id(num_blocks, "vec_id").alias("block"), "vec_id", "vector"
    )
    schema = (
        "block int, ids array<long>, dimensions long, longest double, slices binary"
    )
    return stored(
        partitioned_df.groupBy("block").applyInArrow(build_index_block, schema)
    )


def search(
    index_df: DataFrame, queries_df: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries_df`` contains quantised vectors. Self-matches (same id) are excluded, and ties are
    broken by the smaller id. Shorter vectors are zero-padded. The result is empty if either input is
    empty. The job fails if a score exceeds 64 bits; in that case, quantise with a smaller scale.
    """

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield _top_k_in_tile(tile, k)

    num_index_blocks = (index_df.agg(F.max("block")).first()[0] or 0) + 1
    num_query_blocks = block_count(queries_df.count(), block_queries)
    query_blocks_df = queries_df.groupBy(
        hash_block_id(num_query_blocks, "vec_id").alias("query_block")
    ).agg(collect_list(struct("vec_id", "vector")).alias("queries"))
    # Tiles are small but compute-heavy, so set the partition count explicitly rather than by size.
    shuffle_partitions = int(
        index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["block", "query_block"]
    index_df, query_blocks_df = (
        df.repartition(
            min(num_index_blocks * num_query_blocks, shuffle_partitions), *join_keys
        )
        for df in (
            index_df.withColumn("query_block", explode_block_ids(num_query_blocks)),
            query_blocks_df.withColumn("block", explode_block_ids(num_index_blocks)),
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        index_df.join(query_blocks_df.hint("merge"), join_keys)
        .mapInArrow(score_tiles, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _top_k_in_tile(tile: pa.StructScalar, k: int) -> pa.RecordBatch:
    ids = tile["ids"].values.to_numpy()
    queries = tile["queries"].values
    query_ids = queries.field("vec_id").to_numpy()
    weights = _to_matrix(queries.field("vector"))
    shape = -1, tile["dimensions"].as_py(), math.ceil(len(ids) / 64)
    attributes = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(shape)
    # Scores are bounded by the product of the norms (Cauchy-Schwarz), so intermediate overflow is safe.
    score_bound = math.ceil(tile["longest"].as_py() * _longest(weights) * (1 + 1e-9))
    sums = bit_slices.weighted_sums(attributes, weights, score_bound.bit_length() + 1)
    query_indices, row_indices = bit_slices.top_k_rows(
        sums, bit_slices.to_bitmap(ids != query_ids[:, None]), k
    )
    scores = bit_slices.decode_values(sums, query_indices, row_indices)
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices],
            "vec_id": ids[row_indices],
            "score": scores,
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _longest(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix, axis=1).max())
