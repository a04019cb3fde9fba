"""Test the edge cache simulation and cost report with non-default parameters."""

import random
from datetime import date

import pytest

from opslake.operators.costs import GB, Prices, meter_usage, price_usage
from opslake.operators.edge_cache import (
    CacheTtlPolicy,
    _group_by_minute,
    simulate_cache,
)
from tests.support import (
    assert_same_rows,
    at,
    make_table_df,
    get_physical_plan,
    make_df,
)


@pytest.mark.parametrize("crowded_above", [5, 1000])
def test_cache_outcomes_match_sequential_replay_with_skewed_paths(spark, crowded_above):
    rng = random.Random(7)
    ttl_by_path = {"/": 170, "/a.CSS": 400, "/static/b": 400, "/c": 170}
    requests = [
        {
            "request_id": request_id,
            "category": "access",
            "site": "web",
            "http_method": "GET",
            "uri": rng.choice([*ttl_by_path, *["/"] * 30]) + rng.choice(["", "?x.js"]),
            "requested_at": at(rng.randrange(1500)),
            "status_code": rng.choice(["200", "200", "404", None]),
        }
        for request_id in range(3000)
    ]
    expected, cached_at = [], {}
    for request in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        path = request["uri"].partition("?")[0]
        now = request["requested_at"]
        outcome = "miss"
        if (
            path in cached_at
            and (now - cached_at[path]).total_seconds() < ttl_by_path[path]
        ):
            outcome = "hit"
        elif request["status_code"] == "200":
            outcome, cached_at[path] = "stored", now
        expected.append((request["request_id"], outcome))

    request_log_df = make_table_df(spark, "request_log", requests + requests[::9])
    outcomes_df = simulate_cache(
        request_log_df, CacheTtlPolicy(170, 400), crowded_above
    )
    assert_same_rows(outcomes_df.select("request_id", "outcome"), expected)


def test_selects_first_request_per_timestamp_in_one_shuffle(spark):
    requests = [
        ("/", 5, 2),
        ("/", 5, 1),
        ("/", 5, None),
        ("/", 4, 2),
        ("/", 60_000_000, 3),
    ]
    requests += [("", 5, None), (None, 5, 4), ("/", None, 7), ("/", None, 6)]
    schema = "site string, lifetime long, path string, at long, request_id long"
    per_minute_df = _group_by_minute(
        make_df(spark, [("web", 9, *row) for row in requests * 2], schema)
    )
    assert get_physical_plan(per_minute_df).count("Exchange hashpartitioning") <= 1
    assert {
        (row.path, row.minute): row.requests for row in per_minute_df.collect()
    } == {
        ("/", 0): [[4, 2], [5, 1]],
        ("/", 60_000_000): [[60_000_000, 3]],
        ("/", None): [[None, 6]],
        ("", 0): [[5, None]],
        (None, 0): [[5, 4]],
    }


def test_applies_custom_prices_and_memory_and_resets_running_total_monthly(spark):
    report_fields = [
        "\tBilled Duration: x ms\tBilled Duration: 1500 ms\tBilled Duration: 7 ms",
        "",
    ]
    base_line = {"log_group": "/functions/f", "logged_at": at()}
    log_lines = [
        {**base_line, "line_id": line_id, "message": f"REPORT RequestId: r{fields}"}
        for line_id, fields in enumerate(report_fields)
    ]
    days = [date(2025, 2, 27), date(2025, 2, 28), date(2025, 3, 1)]
    base_listing = {"bucket": "b", "object_key": "k", "size_bytes": 28 * 31 * GB}
    usage_df = meter_usage(
        make_table_df(spark, "log_lines", log_lines * 2),
        make_table_df(spark, "request_log", []),
        make_table_df(spark, "storage_events", []),
        make_table_df(
            spark,
            "object_listings",
            [{**base_listing, "scan_date": day} for day in days * 2],
        ),
        memory_gb=2,
    )
    report_df = price_usage(usage_df, Prices(invocations=1, compute=10, storage=2))
    assert_same_rows(
        report_df.filter("meter <> 'log_ingest'").drop("resource"),
        [
            ("invocations", at().date(), 2.0, 2.0, 2.0),
            ("compute", at().date(), 3.0, 30.0, 30.0),
            ("storage", days[0], 31.0, 62.0, 62.0),
            ("storage", days[1], 31.0, 62.0, 124.0),
            ("storage", days[2], 28.0, 56.0, 56.0),
        ],
    )
