"""Packs document chunks into training sequences without splitting them further."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from opslake.llm import bin_completion
from opslake.llm.arrays import lengths_to_offsets, parent_indices
from opslake.llm.frames import block_count, hash_block_id, stored

_PLACEMENT_SCHEMA = "file string, row long, sequence_id long, offset long"
_MIN_STEPS = 2000


def pack_chunks(
    chunks: DataFrame,
    max_tokens: int,
    block_pieces: int = 8192,
    steps_per_chunk: int = 2,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``max_tokens``.

    Rows are hash-partitioned into blocks of about ``block_pieces`` chunks, which preserves the
    length distribution in each block and avoids skew. Each block is packed by bin completion, which
    tries up to ``steps_per_chunk`` completions per chunk and is never worse than best fit. Chunks
    within a sequence are contiguous from offset 0. The search uses only lengths and its placements
    are joined back, so its memory use does not depend on the other columns.

    Every row, including duplicates, is placed once and keeps its columns. Rows whose length is
    null, below 1 or above ``max_tokens`` get nulls. Empty input returns an empty result.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"))

    def pack_block(table):
        lengths = table["length"].fill_null(0).to_numpy()
        is_invalid = (lengths < 1) | (lengths > max_tokens)
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        sequence_ids[~is_invalid], offsets[~is_invalid] = _assign_bins(
            lengths[~is_invalid], max_tokens, steps_per_chunk
        )
        sequence_ids += table["block"][0].as_py() << 32
        for name, values in (("sequence_id", sequence_ids), ("offset", offsets)):
            table = table.append_column(name, [np.ma.masked_array(values, is_invalid)])
        return table.drop_columns(["block", "length"])

    # The file name and row index distinguish duplicate rows and are stable across task retries.
    metadata = chunks.metadataColumn("_metadata")
    num_blocks = block_count(chunks.count(), block_pieces)
    block_id = hash_block_id(
        num_blocks, metadata["file_size"], metadata["row_index"]
    ).alias("block")
    locator_cols = metadata["file_name"].alias("file"), metadata["row_index"].alias(
        "row"
    )
    chunk_lengths = chunks.select(block_id, "length", *locator_cols)
    placements = stored(
        chunk_lengths.groupBy("block").applyInArrow(pack_block, _PLACEMENT_SCHEMA)
    )
    return (
        chunks.select(*locator_cols, struct("*").alias("piece"))
        .join(placements.hint("merge"), ["file", "row"])
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_bins(
    lengths: np.ndarray, capacity: int, steps_per_chunk: int
) -> np.ndarray:
    """Return the bin id and the offset within that bin for each length."""
    max_steps = max(steps_per_chunk * len(lengths), _MIN_STEPS)
    bins = bin_completion.pack_bins(lengths.tolist(), capacity, max_steps)
    counts = np.array([len(bin_items) for bin_items in bins], np.int64)
    packed_lengths = np.array(
        [length for bin_items in bins for length in bin_items], np.int64
    )
    bin_ids = parent_indices(counts)
    starts = lengths_to_offsets(packed_lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(counts)[bin_ids]]
    placements = np.empty((2, len(lengths)), np.int64)
    length_order = np.argsort(packed_lengths, kind="stable")
    placements[:, np.argsort(lengths, kind="stable")] = (
        bin_ids[length_order],
        offsets[length_order],
    )
    return placements
