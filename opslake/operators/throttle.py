"""Exact token bucket rate limiting per API key, without iterating over individual requests.

A bucket's state is a single number, ``empty_at``: the time at which it would have been empty,
assuming continuous refill since then. Consuming a token advances it by one refill interval.

Two properties break the sequential dependency. First, once a bucket is known to be full, earlier
requests no longer matter, so a key's requests split into independent segments (the ``stretch``
column). Second, within a *slot* (one refill interval), the outcome depends only on the request
count and the first and last request times. A segment's first slot is computed directly, which is
all a low-traffic key needs. Later slots are scanned in order within each segment, and there are at
most ``rate`` of them per second regardless of the key's request volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import holds
from opslake.functions.times import MICROS_PER_SECOND, floor_to_multiple
from opslake.operators.joins import join_lookup
from opslake.operators.limits import REQUEST_ORDER
from opslake.operators.ordered import (
    previous_non_null,
    row_number,
    running_max,
    scan_in_order,
)
from opslake.operators.shaping import route

KEY = "api_key_id"


@dataclass(frozen=True)
class TokenBucket:
    """A token bucket that refills at ``rate`` tokens per second, up to ``burst``.

    Time is measured in ticks, sized so that the refill interval is a whole number of ticks.
    """

    rate: int = 50
    burst: int = 100

    def __post_init__(self) -> None:
        if self.rate < 1 or self.burst < 2 or self.ticks_per_micro > 1000:
            raise ValueError(
                "needs a burst of 2 or more and a rate of at most three leading digits"
            )

    @property
    def ticks_per_micro(self) -> int:
        """Ticks per microsecond."""
        return self.rate // math.gcd(self.rate, MICROS_PER_SECOND)

    @property
    def token(self) -> int:
        """Ticks needed to refill one token."""
        return MICROS_PER_SECOND // math.gcd(self.rate, MICROS_PER_SECOND)

    @property
    def capacity(self) -> int:
        """Ticks needed to fill an empty bucket."""
        return self.burst * self.token

    def tick(self, timestamp: Column | str) -> Column:
        """Convert a timestamp to ticks."""
        return unix_micros(timestamp) * self.ticks_per_micro

    def slot(self, tick: Column) -> Column:
        """Return the first tick of the slot containing ``tick``."""
        return floor_to_multiple(tick, self.token)

    def after(
        self, empty_at: Column, request_count: Column, last_tick: Column
    ) -> Column:
        """Return the state after ``request_count`` requests in one slot, from ``empty_at``."""
        tokens = call_function("div", last_tick - empty_at, lit(self.token))
        return (
            empty_at
            + when(request_count > 0, least(request_count, tokens)).otherwise(0)
            * self.token
        )


def throttle(
    requests: DataFrame,
    bucket: TokenBucket = TokenBucket(),
    starts: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct request with its ``admitted`` flag and the resulting ``empty_at``.

    ``starts`` holds each key's ``empty_at`` from earlier slots; other keys start with a full bucket.
    """
    requests = requests.select(KEY, *REQUEST_ORDER)
    if starts is None:
        requests = requests.withColumn("left_over", lit(None).cast("long"))
    else:
        prior_states = starts.select(KEY, col("empty_at").alias("left_over"))
        requests = join_lookup(requests, prior_states, [KEY], "left")
    slotted_requests = checkpoint(_assign_slots(requests, bucket))
    first_slot_rows, later_slot_rows = route(
        slotted_requests, col("slot") == col("stretch.slot")
    )
    slot_states = _scan_slot_states(
        _summarize_slots(later_slot_rows, bucket), bucket.token
    )
    requests_with_state = join_lookup(
        later_slot_rows, slot_states, [KEY, "slot"]
    ).unionByName(first_slot_rows.withColumn("found", col("stretch.found")))
    initial_state = col("found")
    position = col("place_in_slot")
    before = bucket.after(initial_state, position - 1, col("tick_before"))
    after = bucket.after(initial_state, position, col("tick"))
    return requests_with_state.withColumns(
        {"admitted": after > before, "empty_at": after}
    ).select("request_id", KEY, "requested_at", "admitted", "empty_at")


def _assign_slots(requests: DataFrame, bucket: TokenBucket) -> DataFrame:
    """Assign each request a row number ``n``, a ``slot``, a position in that slot, and a segment.

    The segment column, ``stretch``, holds its first request's ``n``, ``slot`` and initial state.
    """
    tick = col("tick")
    prev_tick = col("tick_before")
    slot = col("slot")
    n = col("n")
    # The bucket is known to be full after a long idle period, or if it would be full even with
    # every earlier request admitted.
    slack = tick - n * bucket.token
    required_slack = greatest(
        "most_slack", col("left_over") + bucket.capacity - bucket.token
    )
    is_segment_start = (
        (n == 1) | (tick - prev_tick >= bucket.capacity) | (slack >= required_slack)
    )
    is_slot_start = ~holds(prev_tick >= slot)
    initial_state = greatest(tick - bucket.capacity, "left_over").alias("found")
    return scan_in_order(
        requests.distinct().withColumn("tick", bucket.tick("requested_at")),
        [KEY],
        REQUEST_ORDER,
        {
            "n": row_number(),
            "tick_before": previous_non_null(tick),
            "slot": bucket.slot(tick),
        },
        {
            "most_slack": running_max(slack),
            "slot_opener": running_max(when(is_slot_start, n)),
        },
        {
            "stretch": running_max(
                when(is_segment_start, struct(n, slot, initial_state))
            )
        },
        {"place_in_slot": n - col("slot_opener") + 1},
        sample_from=requests,
    ).drop("left_over", "most_slack", "slot_opener")


def _summarize_slots(requests: DataFrame, bucket: TokenBucket) -> DataFrame:
    """Aggregate to one row per slot, with ``floor`` as the lower bound on its initial state."""
    segment = col("stretch")
    prev_tick = col("tick_before")
    is_second_slot = bucket.slot(prev_tick) == segment["slot"]
    after_first_slot = bucket.after(
        segment["found"], col("n") - segment["n"], prev_tick
    )
    min_state = greatest(
        F.min("tick") - bucket.capacity, F.max(when(is_second_slot, after_first_slot))
    )
    return requests.groupBy(KEY, segment, "slot").agg(
        bool_or(is_second_slot).alias("is_second"),
        min_state.alias("floor"),
        count("*").alias("requests"),
        F.max("tick").alias("last_tick"),
    )


def _scan_slot_states(slots: DataFrame, ticks_per_token: int) -> DataFrame:
    """Compute each slot's initial state, ``found``, by streaming Arrow batches in order."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = 0
        for batch in batches:
            initial_states = []
            columns = batch.select(
                ["is_second", "floor", "requests", "last_tick"]
            ).to_pydict()
            for is_second_slot, min_state, request_count, last_tick in zip(
                *columns.values()
            ):
                state = min_state if is_second_slot else max(state, min_state)
                initial_states.append(state)
                state += ticks_per_token * min(
                    request_count, (last_tick - state) // ticks_per_token
                )
            yield batch.select([KEY, "slot"]).append_column(
                "found", pa.array(initial_states, pa.int64())
            )

    sorted_slots = (
        slots.repartition(KEY, "stretch")
        .sortWithinPartitions(KEY, "slot")
        .drop("stretch")
    )
    return sorted_slots.mapInArrow(
        scan_partition, f"{KEY} string, slot bigint, found bigint"
    )
