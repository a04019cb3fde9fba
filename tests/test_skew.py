"""Tests that skew-aware operators match standard windows and joins and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    last,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from opslake.operators import ordered
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.keys import distinct_top_candidates, latest_by_key, top_by_key
from opslake.operators.skew import sample_hot_keys
from tests.support import assert_same_rows, get_physical_plan, settings

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return skewed rows (1/3 hot key, 1/6 null key) with tied timestamps and sparse values."""
    return spark.range(ROW_COUNT, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 > 1 THEN concat('k', id % 997) END AS key",
        "CASE WHEN id % 50 > 0 THEN timestamp_micros(pmod(hash(id), 2000)) END AS time",
        "CASE WHEN pmod(hash(id, 1), 40) = 0 THEN hash(id, 2) % 100 END AS value",
    )


def max_partition_rows(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_standard_windows(skewed, keys, as_if_large):
    value = col("value")
    actual_df = ordered.scan_in_order(
        skewed,
        keys,
        ["time", "id"],
        {
            "n": ordered.row_number(),
            "from_end": ordered.row_number(backwards=True),
            "total": ordered.running_sum(value),
            "most": ordered.running_max(value),
            "before": ordered.previous_non_null(value),
            "after": ordered.next_non_null(value),
        },
        {"second_step": ordered.running_sum(col("before"))},
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    previous_value = last(value, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        row_number().over(window).alias("n"),
        count("*")
        .over(window.rowsBetween(0, Window.unboundedFollowing))
        .alias("from_end"),
        F.sum(value).over(window).alias("total"),
        F.max(value).over(window).alias("most"),
        previous_value.alias("before"),
        first(value, True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    ).withColumn("second_step", F.sum("before").over(window))
    assert_same_rows(actual_df, expected_df)


def test_only_high_frequency_keys_are_hot(skewed, as_if_large):
    hot_key_samples = sample_hot_keys(skewed, ["key"], col("key"))
    assert {"hot", None} <= {samples[0] for samples in hot_key_samples.values()}
    assert len(hot_key_samples) < 6


def test_small_tables_have_no_hot_keys(skewed):
    assert sample_hot_keys(skewed, ["key"]) == {}


def test_window_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = ordered.scan_in_order(
            skewed, ["key"], ["time", "id"], {"n": ordered.row_number()}
        )
        assert max_partition_rows(numbered_df.filter("n > 0")) < ROW_COUNT / 10


def test_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookup(
            skewed, skewed.groupBy("key").agg(F.max("id").alias("top")), ["key"], "left"
        )
        assert (
            max_partition_rows(joined_df.filter("top IS NULL OR top >= id"))
            < ROW_COUNT / 10
        )
        assert "Broadcast" not in get_physical_plan(joined_df)


def test_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=40).select(
        (col("id") < 0).alias("key")
    )
    joined_df = join_lookup(
        duplicates_df, duplicates_df.groupBy("key").count(), ["key"]
    )
    assert max_partition_rows(joined_df) < ROW_COUNT / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_standard_joins(spark, skewed, how, as_if_large):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k5', 3), (NULL, 4) AS t(key, label)"
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    wide_df = spark.range(3).select(
        "id", array(repeat(lit("x"), 12 << 20)).alias("texts")
    )
    assert not Lookup(wide_df).is_small
    assert Lookup(spark.range(3000)).is_small
    assert Lookup(spark.range(3).filter("false")).is_small


def test_top_and_latest_by_key_reduce_rows_before_shuffle(skewed):
    assert "row_number(), 1000, Partial" in get_physical_plan(
        top_by_key(skewed, ["key"], ["id"], 1000)
    )
    assert "partial_max_by" in get_physical_plan(latest_by_key(skewed, ["key"], ["id"]))


def test_duplicates_do_not_displace_distinct_top_rows(spark):
    duplicates_df = spark.range(900, numPartitions=4).selectExpr(
        "id div 3 AS n", "id div 3 % 2 AS key"
    )
    candidates_df = distinct_top_candidates(duplicates_df, ["key"], ["n"], 2)
    assert "dense_rank(n" in get_physical_plan(
        candidates_df
    ) and ", 2, Partial" in get_physical_plan(candidates_df)
    top_df = top_by_key(candidates_df, ["key"], ["n"], 2)
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
