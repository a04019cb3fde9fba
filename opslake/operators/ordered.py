"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in a single task. This module range-partitions hot keys at sampled
boundaries, evaluates the window within each partition, and merges in partial aggregates (one row
per partition) from the others. Results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from opslake.execution import checkpoint
from opslake.operators.skew import json_literal, key_hash, sample_hot_keys

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the start of a group to the current row.

    ``combine`` merges the result within a range partition with that of all preceding partitions.
    ``backwards`` reverses the sort order, and ``inclusive=False`` excludes the current row.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    backwards: bool = False

    def over(
        self, value: Column, partition_by: Sequence[Column], order_by: Sequence[Column]
    ) -> Column:
        """Return the aggregate of ``value`` as a standard window expression."""
        sort_cols = (
            [column.desc() for column in order_by] if self.backwards else order_by
        )
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        frame_end = 0 if self.inclusive else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def summary(self, order_by: Sequence[Column]) -> Column:
        """Return the partial aggregate for a range partition, without requiring sorted input."""
        if self.aggregate is not _last_not_null:
            return self.aggregate(self.value)
        last_by = min_by if self.backwards else max_by
        return last_by(self.value, when(self.value.isNotNull(), struct(*order_by)))


def running_sum(value: Column, backwards: bool = False) -> RunningAggregate:
    """Return the cumulative sum of ``value``."""
    return RunningAggregate(value, F.sum, _null_safe_add, backwards=backwards)


def row_number(backwards: bool = False) -> RunningAggregate:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1), backwards)


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum of ``value``."""
    return RunningAggregate(value, F.max, greatest)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` before the current row."""
    return RunningAggregate(value, _last_not_null, coalesce, inclusive=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the first non-null ``value`` after the current row."""
    return RunningAggregate(
        value, _last_not_null, coalesce, inclusive=False, backwards=True
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate | Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order_by`` ascending.

    Each step adds columns that later steps may use; all steps share one shuffle. ``order_by``
    should be unique within a group. ``sample_from`` is a cheaper DataFrame to sample for hot keys,
    with roughly the same keys and sort values, such as ``df`` before deduplication.
    """
    partition_id = _piece(df if sample_from is None else sample_from, keys, order_by)
    key_cols = [col(key) for key in keys]
    sort_cols = [col(name) for name in order_by]
    aggregates_by_step = [
        {
            name: expr
            for name, expr in step.items()
            if isinstance(expr, RunningAggregate)
        }
        for step in steps
    ]
    if partition_id is not None:
        df = df.withColumn("_piece", partition_id)
        # Checkpoint to avoid recomputing the hot-key rows for each step's partial aggregates.
        if sum(map(bool, aggregates_by_step)) > 1:
            df = checkpoint(df)
    for step, aggregates in zip(steps, aggregates_by_step):
        if partition_id is not None and aggregates:
            df = _scan_range_partitions(df, keys, sort_cols, aggregates)
        else:
            df = df.withColumns(
                {
                    name: agg.over(agg.value, key_cols, sort_cols)
                    for name, agg in aggregates.items()
                }
            )
        df = df.withColumns(
            {name: expr for name, expr in step.items() if name not in aggregates}
        )
    return df.drop("_piece")


def _piece(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column | None:
    """Return a range partition ID column (null for non-hot keys), or None if no key is hot."""
    sort_key = struct(key_hash(keys).alias("_key"), *order_by)
    hot_key_samples = sample_hot_keys(
        df, keys, to_json(sort_key, _JSON_TIMESTAMP_OPTIONS)
    )
    if not hot_key_samples:
        return None
    sampled_bounds = [
        bound for samples in hot_key_samples.values() for bound in samples
    ]
    sort_key_type = df.select(sort_key).schema[0].dataType
    bounds = sort_array(
        json_literal(f"[{','.join(sampled_bounds)}]", ArrayType(sort_key_type))
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(bounds, next_index) <= sort_key, next_index
        ).otherwise(index)

    strides = [1 << bit for bit in reversed(range(len(sampled_bounds).bit_length()))]
    range_index = F.aggregate(lit(strides), lit(0), binary_search_step)
    return when(
        key_hash(keys).isin(list(hot_key_samples)),
        struct(*keys, range_index.alias("_number")),
    )


def _scan_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_id = col("_piece")
    prefix_cols = {name: f"_before_{name}" for name in aggregates}
    partial_aggregates = (
        df.filter(partition_id.isNotNull())
        .groupBy(partition_id)
        .agg(
            *(
                agg.summary(order_by).alias(prefix_cols[name])
                for name, agg in aggregates.items()
            )
        )
    )
    prefix_window = [partition_id[key] for key in keys], [partition_id["_number"]]
    prefix_aggregates = partial_aggregates.withColumns(
        {
            prefix_cols[name]: replace(agg, inclusive=False).over(
                col(prefix_cols[name]), *prefix_window
            )
            for name, agg in aggregates.items()
        }
    )
    local_window = [*map(col, keys), partition_id], order_by
    results = {
        name: agg.combine(agg.over(agg.value, *local_window), col(prefix_cols[name]))
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: at most two partitions per sampled row, and the sample size is bounded.
    return (
        df.join(broadcast(prefix_aggregates), "_piece", "left")
        .withColumns(results)
        .drop(*prefix_cols.values())
    )


def _last_not_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
