"""Query and diff helpers for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from opslake.functions.conditions import all_of, first_matching_case
from opslake.operators.keys import distinct_top_candidates


def select_where(table: DataFrame, **filters: object) -> DataFrame:
    """Filter rows by column equality. The predicate is pushed down to the Parquet scan."""
    return table.filter(all_of(col(name) == value for name, value in filters.items()))


def select_latest(table: DataFrame, order_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` distinct rows, sorted by ``order_cols`` descending."""
    descending = [desc(name) for name in order_cols]
    return (
        distinct_top_candidates(table, [], descending, limit)
        .orderBy(*descending)
        .limit(limit)
    )


def diff_tables(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes between two snapshots: ``event_name``, ``old_image``, ``new_image``."""
    row_image = struct(*(name for name in after.columns if name not in keys))
    old, new = col("old_image"), col("new_image")
    joined = before.select(*keys, row_image.alias("old_image")).join(
        after.select(*keys, row_image.alias("new_image")), list(keys), "full"
    )
    event_name = first_matching_case(
        {"INSERT": old.isNull(), "REMOVE": new.isNull()}, "MODIFY"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys, event_name.alias("event_name"), old, new
    )
