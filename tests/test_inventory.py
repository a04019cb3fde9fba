"""Tests for the inventory table, file search and storage policies."""

import json
import random
from datetime import date

import pytest

from opslake.jobs.inventory import (
    Inventory,
    list_recent,
    process_search_requests,
    write_tier_lists,
)
from opslake.operators.inventory import forecast_growth
from opslake.operators.listing import search_names
from opslake.operators.policies import LifecyclePolicy, effective_tags
from opslake.sinks.operation_log import OperationLog
from tests.support import (
    assert_same_rows,
    at,
    call,
    make_table_df,
    get_physical_plan,
    to_tuples,
)


def listed(key, day=1, size=1, bucket="b", **fields):
    return {
        "bucket": bucket,
        "object_key": key,
        "scan_date": date(2025, 3, day),
        "size_bytes": size,
        **fields,
    }


@pytest.fixture
def log(spark, tmp_path):
    return OperationLog(spark, str(tmp_path / "log"))


def details(log):
    return [
        json.loads(text)
        for (text,) in to_tuples(log.table.read().orderBy("epoch_seconds"), "details")
    ]


def test_inventory_handles_repeated_and_out_of_order_scans(spark, tmp_path, log):
    rows = [listed("stays", 1, 10), listed("vanishes", 1, 5), listed("stays", 2, 20)]
    listings_df = make_table_df(spark, "object_listings", rows * 2)
    inventory = Inventory(spark, str(tmp_path / "inventory"), log)
    for day in (2, 1, 1):
        inventory.apply_scan(listings_df, date(2025, 3, day))

    assert dict(to_tuples(inventory.read(), "file_key", "size_bytes")) == {
        "stays": 20,
        "vanishes": 5,
    }
    first_day_df = inventory.read(date(2025, 3, 1))
    assert to_tuples(first_day_df, "file_key") == [("vanishes",)]
    assert "PartitionFilters: [isnotnull(scan_date" in get_physical_plan(first_day_df)
    assert [(d["files_processed"], d["total_size"]) for d in details(log)] == [
        (1, 20),
        (2, 15),
        (2, 15),
    ]


def test_list_recent_is_capped_at_one_year_and_1000_entries(spark, log):
    rows = [listed(f"{n:04d}", 2) for n in range(1001)] + [
        listed("too old", 1, bucket="c")
    ]
    recent_df = list_recent(
        make_table_df(spark, "object_listings", rows), date(2026, 3, 1), 9999, 9999, log
    )
    assert recent_df.count() == 1000
    assert [(entry["bucket"], entry["count"]) for entry in details(log)] == [
        ("b", 1000)
    ]


@pytest.mark.parametrize(
    "few_names", [0, 1000], ids=["by anchors", "by trying each name"]
)
def test_search_matches_keys_by_case_insensitive_substring(
    spark, few_names, at_any_scale
):
    rng = random.Random(9)

    def make_random_text(max_length):
        return "".join(rng.choices("aAbÀà%_.😀", k=rng.randint(1, max_length)))

    keys = sorted({make_random_text(80) for _ in range(300)})
    names = sorted(
        {make_random_text(5).lower() for _ in range(60)}
        | {key[2:].lower() for key in keys[::30] if key[2:]}
    )
    requests = [(name, limit) for name in names for limit in (2, 500)]
    result_df = search_names(
        spark.createDataFrame(requests, "search_name string, limit int"),
        make_table_df(spark, "object_listings", map(listed, keys)).select(
            "bucket", "object_key"
        ),
        few_names,
    )
    expected = [
        (n, limit, [k for k in keys if n in k.lower()][:limit] or None)
        for n, limit in requests
    ]
    assert_same_rows(
        result_df.select("search_name", "limit", "entries.object_key"), expected
    )


def test_logs_result_count_or_error_for_each_search(spark, log):
    cases = {
        '{"name": " CITTÀ "}': 2,
        '{"name": "citt", "limit": "1"}': 1,
        '{"name": "citt", "limit": 100000000000000000000}': 3,
        '{"name": "nothing"}': 0,
        '{"name": " "}': "missing_name",
        '{"name": "a", "limit": null}': "bad_limit",
        '{"name": "a", "limit": 0}': "bad_limit",
        "[]": "bad_json",
    }
    calls_df = make_table_df(
        spark, "function_calls", [call("search_files", payload) for payload in cases]
    )
    listings_df = make_table_df(
        spark, "object_listings", map(listed, ["città", "Città/x", "citta"])
    )
    assert process_search_requests(calls_df, listings_df, log).count() == 6
    entries = sorted(details(log), key=lambda entry: entry["call_id"])
    assert [entry.get("error", entry.get("count")) for entry in entries] == list(
        cases.values()
    )


def test_objects_change_tier_only_after_exceeding_age_threshold(spark, tmp_path):
    tier_by_age = {
        30: "hot",
        31: "cool",
        90: "cool",
        91: "archive",
        365: "archive",
        366: "delete",
        -1: "hot",
    }
    rows = [
        listed(f"old/{age}", last_modified=at(-1, days=-age)) for age in tier_by_age
    ]
    rows += [
        listed("old/unknown"),
        listed("Old/case"),
        listed("old/page", blob_type="PageBlob"),
    ]
    policy = LifecyclePolicy(prefixes=["old/", "tmp/"])
    tiers_df = write_tier_lists(
        make_table_df(spark, "object_listings", rows), at(), str(tmp_path), policy
    )
    assert_same_rows(
        tiers_df.select("age_days", "tier"), [*tier_by_age.items(), (None, "hot")]
    )
    assert {path.name for path in tmp_path.glob("*/tier=*")} == {
        f"tier={tier}" for tier in tier_by_age.values()
    }


def test_later_tags_take_precedence_even_with_null_value(spark):
    tags = [("a", "1"), None, (None, "x"), ("a", None), ("A", "2"), ("fixed", "3")]
    listings_df = make_table_df(
        spark,
        "object_listings",
        [listed("k", tags=[t and dict(name=t[0], value=t[1]) for t in tags])],
    )
    merged_df = effective_tags(listings_df, {"a": "0", "d": "0"}, {"fixed": "9"}).drop(
        "bucket", "object_key"
    )
    assert_same_rows(
        merged_df,
        [
            ("a", None, "object"),
            ("A", "2", "object"),
            ("d", "0", "default"),
            ("fixed", "9", "enforced"),
        ],
    )


def test_growth_requires_two_scans_and_is_zero_for_constant_size(spark):
    large_size = 9_000_000_000_000_001
    rows = [listed("k", day, large_size, "flat") for day in (1, 2, 6)] + [
        listed("k", 1, 7, "once")
    ]
    rows += [listed("k", day, 100 - 10 * day, "shrinks") for day in (1, 2, 6)]
    listings_df = make_table_df(spark, "object_listings", rows)
    forecast_df = forecast_growth(listings_df, date(2025, 3, 31)).orderBy("bucket")
    flat, single_scan, shrinking = to_tuples(
        forecast_df, "bytes_per_day", "forecast_bytes"
    )
    assert (flat, single_scan, shrinking) == (
        (0.0, float(large_size)),
        (None, None),
        pytest.approx((-10, -210)),
    )
