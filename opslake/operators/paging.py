"""Offset-based and cursor-based pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import first_matching_case
from opslake.functions.delimited import field_named
from opslake.operators.joins import join_lookup, semi_join
from opslake.operators.keys import top_by_key
from opslake.operators.loading import RESERVED_COLUMNS
from opslake.operators.ordered import (
    previous_non_null,
    next_non_null,
    row_number,
    running_sum,
    scan_in_order,
)
from opslake.operators.shaping import route

MAX_PAGE_ROWS = 1000

# Up to this depth, taking the top N rows in each task is cheaper than numbering all rows.
_MAX_SHALLOW_PAGE_DEPTH = 10_000
_MAX_WINDOW_GROUP_LIMIT = 999
_SORT_SPEC_COLUMNS = ["table_name", "order_by", "order_dir"]


def page_by_offset(
    df: DataFrame, order_by: Sequence[str], descending: bool, limit: int, offset: int
) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + limit`` as ``position`` and ``row`` columns.

    ``order_by`` must uniquely identify each row.
    """
    limit = min(limit, MAX_PAGE_ROWS)
    keyed_rows = df.select(struct(*order_by).alias("rank"), struct("*").alias("row"))
    if offset + limit > _MAX_SHALLOW_PAGE_DEPTH:
        numbered = scan_in_order(
            keyed_rows, [], ["rank"], {"position": row_number(backwards=descending)}
        )
        on_page = col("position").between(offset + 1, offset + limit)
        return numbered.filter(on_page).select("position", "row")
    sort_order = desc("rank") if descending else asc("rank")
    page = keyed_rows.orderBy(sort_order).offset(offset).limit(limit)
    # The unpartitioned window is safe because it only processes a single page.
    page_row_number = F.row_number().over(Window.orderBy(sort_order))
    return page.select((page_row_number.cast("long") + offset).alias("position"), "row")


def serve_pages(requests: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Return the page for each validated request from the output of a ``TableLoader``.

    Every request gets an ``outcome``. A ``served`` request returns its page rows; any other returns
    one row: ``unknown_table``, ``unknown_column`` or ``empty_page`` (which reports ``total_rows``).
    Each sort order is computed once and shared across requests.
    """
    table_rows = table_rows.withColumnRenamed("target_table", "table_name")
    table_stats = table_rows.groupBy("table_name", "column_names").agg(
        count("*").alias("total_rows")
    )
    order_by = col("order_by")
    offset = col("page_offset")
    total = col("total_rows")
    page_end = offset + col("page_limit")
    position = col("position")
    is_known_column = order_by.isin(RESERVED_COLUMNS) | array_contains(
        "column_names", order_by
    )
    rejection_reasons = {
        "unknown_table": total.isNull(),
        "unknown_column": ~is_known_column,
        "empty_page": (col("page_limit") <= 0) | (offset >= total),
    }
    classified_requests = checkpoint(
        join_lookup(requests, table_stats, ["table_name"], "left")
        .withColumn("order_by", lower(order_by))
        .withColumn(
            "outcome", first_matching_case(rejection_reasons, otherwise="served")
        )
        .drop("column_names")
    )
    served, rejected = route(classified_requests, col("outcome") == "served")
    served = served.withColumn("depth", least(page_end, total))
    page_positions = served.withColumn(
        "position", explode(sequence(offset + 1, "depth"))
    )
    requested_rows = semi_join(
        _rank_top_rows(table_rows, served),
        page_positions,
        [*_SORT_SPEC_COLUMNS, "position"],
    )
    pages = join_lookup(
        page_positions, requested_rows, [*_SORT_SPEC_COLUMNS, "position"]
    )
    is_page = col("outcome").isin("served", "empty_page")
    has_more = when(is_page, col("page_limit") < total - offset)
    return pages.unionByName(rejected, allowMissingColumns=True).select(
        "call_id",
        "outcome",
        position,
        "table_name",
        "id",
        "cell_values",
        total,
        has_more.alias("has_more"),
    )


def _rank_top_rows(table_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign rows a ``position`` in each requested sort order, covering at least its ``depth``.

    Unless a sort order requires deep pagination, each task emits only its local top N rows.
    """
    sort_specs = requests.groupBy(*_SORT_SPEC_COLUMNS).agg(
        (F.max("depth") > _MAX_WINDOW_GROUP_LIMIT).alias("is_deep")
    )
    # IDs increase with created_at, so sorting by either leaves the value null and uses id alone.
    sort_value = field_named(col("column_names"), col("cell_values"), col("order_by"))
    sort_key = struct(sort_value.alias("value"), "id")
    is_ascending = col("order_dir") == "ASC"
    keyed_rows = join_lookup(table_rows, sort_specs, ["table_name"]).withColumn(
        "rank", sort_key
    )
    deep, shallow = (
        subset.select(*_SORT_SPEC_COLUMNS, "rank", "id", "cell_values")
        for subset in route(keyed_rows, col("is_deep"))
    )
    sort_cols = [when(is_ascending, col("rank")), desc("rank")]
    top_rows = top_by_key(
        shallow, _SORT_SPEC_COLUMNS, sort_cols, _MAX_WINDOW_GROUP_LIMIT
    )
    position = when(is_ascending, col("up")).otherwise(col("down"))
    row_numbers = {
        "up": row_number(),
        "down": row_number(backwards=True),
        "position": position,
    }
    return top_rows.union(
        scan_in_order(deep, _SORT_SPEC_COLUMNS, ["rank"], row_numbers).select(
            *top_rows.columns
        )
    )


def pages_by_cursor(
    requests: DataFrame, df: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return ``limit`` rows after each request's ``cursor``, or the first page if it is null.

    Each row includes its ``position`` in the page and the page's ``next_cursor`` (null on the last
    page). Distinct cursors are unioned with the data rows so that the table is sorted only once.
    """
    cursors = requests.select(
        col("cursor").alias(key), lit(True).alias("_asks")
    ).distinct()
    combined = df.withColumn("_asks", lit(False)).unionByName(
        cursors, allowMissingColumns=True
    )
    is_data_row = ~col("_asks")
    row_index = col("_place")
    position = col("position")
    aggregates = {
        "_place": running_sum(is_data_row.cast("int")),
        "_more": next_non_null(when(is_data_row, True)),
    }
    data_rows, cursor_rows = route(
        checkpoint(scan_in_order(combined, [], [key, "_asks"], aggregates)), is_data_row
    )
    page_positions = cursor_rows.select(
        struct(col(key).alias("cursor")).alias("_page"),
        row_index,
        explode(sequence(lit(1), lit(limit))).alias("position"),
    ).withColumn("_place", row_index + position)
    entry = struct(position, *df.columns)
    pages = (
        join_lookup(
            page_positions, semi_join(data_rows, page_positions, ["_place"]), ["_place"]
        )
        .groupBy("_page")
        .agg(
            collect_list(entry).alias("_entries"),
            F.max(when((position == limit) & col("_more"), col(key))).alias(
                "next_cursor"
            ),
        )
    )
    responses = join_lookup(
        requests.withColumn("_page", struct("cursor")), pages, ["_page"]
    )
    return responses.select(
        *requests.drop("cursor").columns, inline("_entries"), "next_cursor"
    )


def page_by_cursor(
    df: DataFrame, key: str, cursor: object | None, limit: int
) -> DataFrame:
    """Return the next ``limit`` rows after ``cursor``, ordered by a unique ``key``."""
    remaining = df if cursor is None else df.filter(col(key) > lit(cursor))
    return remaining.orderBy(key).limit(limit)


def build_cursor_pages(
    listings: DataFrame, is_match: Column, page_size: int = 100
) -> DataFrame:
    """Paginate each bucket's distinct keys and return the cursors and match counts per page."""
    keys = listings.select("bucket", "object_key")
    key = col("object_key")
    numbered = scan_in_order(
        keys.distinct().withColumn("match", is_match.cast("int")),
        ["bucket"],
        ["object_key"],
        {
            "place": row_number(),
            "matches_so_far": running_sum(col("match")),
            "key_before": previous_non_null(key),
            "is_followed": next_non_null(lit(True)),
        },
        sample_from=keys,
    )
    page_no = expr(f"(place - 1) div {page_size:d} + 1").alias("page_no")
    is_page_start = (col("place") - 1) % page_size == 0
    return numbered.groupBy("bucket", page_no).agg(
        F.max(when(is_page_start, col("key_before"))).alias("after_key"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        count("*").cast("int").alias("entries"),
        F.sum("match").cast("int").alias("matches"),
        F.max("matches_so_far").alias("matches_so_far"),
        every(col("is_followed").isNotNull()).alias("has_more"),
    )
