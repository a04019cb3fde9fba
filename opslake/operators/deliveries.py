"""Batch each subscription's events, in order, into deliveries limited by event count and size.

Delivery boundaries depend on all preceding events. To avoid processing a whole subscription in one
task, events are split into chunks. The first delivery in a chunk has only a few possible start
offsets, so each chunk is summarized for all of them in one pass. A prefix scan over the summaries
then resolves each chunk's actual start offset, from which it is split into deliveries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from opslake.execution import checkpoint, flat_map_rows
from opslake.operators.ordered import row_number, scan_in_order

_CHUNK_KEYS = ["rule_name", "chunk"]


@dataclass(frozen=True)
class DeliveryLimits:
    """Maximum event count and size per delivery. An oversized event is delivered on its own."""

    max_events: int = 1
    max_kilobytes: int = 64

    def ends(self, sizes: Sequence[int]) -> list[int]:
        """Return the exclusive end index of a delivery starting at each event."""
        prefix_sums = list(accumulate(sizes, initial=0))
        ends_by_size = (
            bisect_right(prefix_sums, offset + 1024 * self.max_kilobytes) - 1
            for offset in prefix_sums
        )
        return [
            min(max(end, i + 1), i + self.max_events)
            for i, end in enumerate(ends_by_size)
        ][:-1]


def pack_deliveries(
    matches: DataFrame, limits: DeliveryLimits, chunk_events: int = 16_384
) -> DataFrame:
    """Return one row per ``rule_name`` and ``delivery_no``, with its ``events`` in arrival order.

    ``matches`` must contain distinct rows with ``received_at``, ``event_id`` and ``event_bytes``.
    """
    chunk_events = max(chunk_events, limits.max_events)

    def summarize_chunk(sizes: list[int]) -> Iterator[tuple]:
        """Yield the delivery count and next chunk's start offset for each possible start offset."""
        ends = limits.ends(sizes)[:chunk_events]
        counts = [0] * (len(sizes) + 1)
        next_offsets = [i - len(ends) for i in range(len(sizes) + 1)]
        for i in reversed(range(len(ends))):
            counts[i], next_offsets[i] = counts[ends[i]] + 1, next_offsets[ends[i]]
        yield counts[: limits.max_events], next_offsets[: limits.max_events]

    def resolve_offsets(summaries: list[dict]) -> Iterator[tuple]:
        offset = prior_count = 0
        for summary in summaries:
            yield summary["chunk"], offset, prior_count
            offset, prior_count = (
                summary["exits"][offset],
                prior_count + summary["counts"][offset],
            )

    def split_chunk(sizes: list[int], offset: int) -> Iterator[tuple]:
        ends = limits.ends(sizes)[:chunk_events]
        slices = []
        while offset < len(ends):
            slices.append((offset + 1, ends[offset] - offset))
            offset = ends[offset]
        yield (slices,)

    chunks = checkpoint(
        _build_overlapping_chunks(matches, chunk_events, limits.max_events - 1)
    )
    chunks = chunks.withColumn("sizes", col("events.event_bytes"))
    summaries = flat_map_rows(
        chunks.drop("events"),
        ["sizes"],
        summarize_chunk,
        "counts array<int>, exits array<int>",
    )
    sorted_summaries = sort_array(
        collect_list(struct("chunk", "counts", "exits"))
    ).alias("summaries")
    offsets = flat_map_rows(
        summaries.groupBy("rule_name").agg(sorted_summaries),
        ["summaries"],
        resolve_offsets,
        "chunk bigint, entry int, earlier bigint",
    )
    with_offsets = chunks.join(offsets.hint("merge"), _CHUNK_KEYS)
    slices = flat_map_rows(
        with_offsets,
        ["sizes", "entry"],
        split_chunk,
        "cuts array<struct<first: int, count: int>>",
    )
    deliveries = transform(
        "cuts", lambda bounds: F.slice("events", bounds["first"], bounds["count"])
    )
    return slices.select("rule_name", "earlier", posexplode(deliveries)).select(
        "rule_name",
        expr("earlier + pos + 1").alias("delivery_no"),
        col("col").alias("events"),
    )


def _build_overlapping_chunks(
    matches: DataFrame, chunk_size: int, overlap: int
) -> DataFrame:
    """Collect each chunk's ordered ``events``, plus the first ``overlap`` of the next chunk."""
    numbered = scan_in_order(
        matches, ["rule_name"], ["received_at", "event_id"], {"n": row_number()}
    )
    chunk_id = expr(f"(n - 1) div {chunk_size:d}")
    in_overlap = (col("n") - 1) % chunk_size < overlap
    chunk = explode(
        array_compact(array(chunk_id, when(in_overlap & (chunk_id > 0), chunk_id - 1)))
    )
    event = struct("n", struct(*matches.drop("rule_name").columns).alias("event"))
    events = sort_array(collect_list(event))["event"].alias("events")
    return numbered.withColumn("chunk", chunk).groupBy(*_CHUNK_KEYS).agg(events)
