"""Tests for keyed tables: pagination, key lookups, replay filters, diffs and select statements."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, explode, timestamp_micros

from opslake.functions.times import timestamp_literal
from opslake.jobs.serving import SortedTable
from opslake.operators import statements
from opslake.operators.items import SecondaryIndex, replay_writes
from opslake.operators.keys import build_replay_filter
from opslake.sinks.tables import Table
from tests.support import assert_same_rows, at, get_physical_plan, to_tuples


def write(write_id, user_id, verb, second=None, arrival_second=0, **attributes):
    timestamps = {
        "written_at": at(write_id if second is None else second),
        "received_at": at(arrival_second),
    }
    return {
        "write_id": write_id,
        "user_id": user_id,
        "verb": verb,
        **timestamps,
        **attributes,
    }


def test_sorted_table_paginates_by_cursor_and_pushes_down_key_filter(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path), ["name"])
    table.store(spark.range(20).selectExpr("string(id) AS name", "id"))
    first_page_df, cursor = table.scan(10)
    second_page_df, next_cursor = table.scan(10, cursor)
    names = [
        name
        for page_df in (first_page_df, second_page_df)
        for (name,) in to_tuples(page_df, "name")
    ]
    assert names == sorted(map(str, range(20))) and next_cursor is None
    requests_df = spark.sql(
        f"VALUES (1, NULL), (2, '{cursor}'), (3, '85'), (4, '9') AS t(call, cursor)"
    )
    page_counts_df = (
        table.scan_all(requests_df, 10).groupBy("call", "next_cursor").count()
    )
    assert_same_rows(page_counts_df, [(1, cursor, 10), (2, None, 10), (3, None, 1)])
    assert to_tuples(table.get("7")) == [
        ("7", 7)
    ] and "EqualTo(name,7)" in get_physical_plan(table.get("7"))


def test_scan_returns_items_up_to_limit(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path), ["id"])
    table.store(spark.range(6000))
    page_df, cursor = table.scan(5000)
    assert (page_df.count(), cursor) == (5000, 4999)
    assert (
        table.scan(5000, cursor)[1] is None and to_tuples(table.scan(1, 6000)[0]) == []
    )


def test_replay_filter_extends_lookback_only_for_late_keys(spark):
    replay_starts_df = spark.range(100).selectExpr(
        "string(id) AS key", "if(id = 7, 5, 1000 + id) AS since"
    )
    history_df = replay_starts_df.withColumn(
        "at", explode(array(timestamp_literal(5), timestamp_micros("since")))
    )
    filtered_df = history_df.filter(
        build_replay_filter(replay_starts_df, "key", col("since"), "at")
    )
    assert filtered_df.count() == 101 and filtered_df.filter("key = '7'").count() == 2


def test_diffs_tables_and_selects_rows_by_value(spark):
    before_df = spark.sql(
        "VALUES (1, 'a', 10), (2, 'b', 20), (3, NULL, 30) AS t(id, name, n)"
    )
    after_df = spark.sql(
        "VALUES (2, 'B', NULL), (3, NULL, 30), (4, 'D', NULL) AS t(id, name, n)"
    )
    diff_df = statements.diff_tables(before_df, after_df, ["id"])
    assert sorted(to_tuples(diff_df.select("id", "event_name", "new_image.*"))) == [
        (1, "REMOVE", None, None),
        (2, "MODIFY", "B", None),
        (4, "INSERT", "D", None),
    ]
    assert to_tuples(statements.select_where(before_df, id=2, name="b")) == [
        (2, "b", 20)
    ]
    assert to_tuples(statements.select_latest(before_df, ["n"], 2), "id") == [
        (3,),
        (2,),
    ]
