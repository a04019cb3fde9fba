"""Latest and top-N rows per key. Partitions are reduced first, so no key is shuffled in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from opslake.functions.conditions import any_of
from opslake.functions.times import timestamp_literal

_MAX_FILTER_KEYS = 32
# Up to this threshold, Spark itself applies the rank limit per partition before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key (last-writer-wins)."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*").select(*df.columns)
    )


def top_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``position``."""
    if limit >= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = _top_per_partition(df, keys, order_by, row_number(), limit)
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def distinct_top_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return a deduplicated superset of each key's top ``limit`` distinct rows, for ``top_by_key``.

    Only each partition's top rows are shuffled, whereas ``distinct`` alone would shuffle them all.
    """
    return _top_per_partition(df, keys, order_by, dense_rank(), limit).distinct()


def top_list_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Collect ``top_by_key`` into one ``entries`` array per key, of at most ``limit`` rows."""
    entry = struct("position", *(name for name in df.columns if name not in keys))
    entries = sort_array(collect_list(entry)).alias("entries")
    return top_by_key(df, keys, order_by, limit).groupBy(*keys).agg(entries)


def build_replay_filter(
    start_times: DataFrame, key: str, since: Column, time_column: str
) -> Column:
    """Build a predicate matching at least all rows with ``time_column`` >= their key's ``since``.

    ``start_times`` has one row per key, and ``since`` is in epoch microseconds. The few keys with
    the earliest start get their own predicates, so a scan reads old row groups only for them.
    """
    earliest = (
        start_times.select(since, key)
        .toDF("since", key)
        .orderBy("since")
        .take(_MAX_FILTER_KEYS + 1)
    )
    per_key_filter = any_of(
        (col(key) == key_value) & (col(time_column) >= timestamp_literal(start))
        for start, key_value in earliest[:_MAX_FILTER_KEYS]
    )
    return per_key_filter | any_of(
        col(time_column) >= timestamp_literal(start)
        for start, _ in earliest[_MAX_FILTER_KEYS:]
    )


def _top_per_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank: Column,
    limit: int,
) -> DataFrame:
    local_rank = rank.over(Window.partitionBy("_task", *keys).orderBy(*order_by))
    ranked = df.withColumn("_task", spark_partition_id()).withColumn(
        "_rank", local_rank
    )
    return ranked.filter(col("_rank") <= limit).select(*df.columns)
