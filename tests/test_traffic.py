"""Tests for rate limits, approximate aggregates and the firewall model on the request log."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from opslake.functions.times import parse_utc
from opslake.jobs.monitoring import score_firewall
from opslake.operators import firewall
from opslake.operators.edge import evaluate_client_access
from opslake.operators.limits import find_rate_limited_requests, compute_quota_usage
from opslake.operators.throttle import TokenBucket, throttle
from opslake.plans.traffic import (
    distinct_clients,
    firewall_block_model,
    latency_percentiles,
)
from opslake.sinks.tables import Table
from opslake.sources.tables import read_table, stream_table
from opslake.streaming.traffic import Throttler
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    make_table_df,
    to_tuples,
)


def request(request_id, micros, key="k", **fields):
    row = {
        "request_id": request_id,
        "requested_at": at(microseconds=micros),
        "category": "access",
    }
    return {**row, "api_key_id": key, "client_ip": key, **fields}


def generate_bursty_requests(count):
    """Yield requests with ties, bursts, slight overload, exact refill intervals and long gaps."""
    rng = random.Random(2)
    micros_by_key = defaultdict(int)
    for request_id in range(count):
        key = rng.choice(["hot", "hot", "other"])
        gaps = [
            [0, 0, 1, 7],
            [9_000, 19_999],
            [20_000, 100_000],
            [0, 3, 333_333, 2_000_000],
        ]
        micros_by_key[key] += rng.choice(gaps[request_id // 250 % 4])
        yield request(request_id, micros_by_key[key], key)


def reference_admissions(requests, bucket):
    tokens, last_seen = {}, {}
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        key, now = row["api_key_id"], row["requested_at"]
        elapsed = Fraction(
            (now - last_seen.get(key, now)) // timedelta(microseconds=1), 10**6
        )
        available_tokens = min(
            tokens.get(key, bucket.burst) + elapsed * bucket.rate, bucket.burst
        )
        tokens[key], last_seen[key] = available_tokens - (available_tokens >= 1), now
        yield row["request_id"], available_tokens >= 1


@pytest.mark.parametrize(
    "bucket", [TokenBucket(), TokenBucket(rate=3, burst=2)], ids=str
)
def test_token_bucket_matches_sequential_reference(spark, bucket, at_any_scale):
    requests = list(generate_bursty_requests(3000))
    expected = list(reference_admissions(requests, bucket))
    decisions_df = throttle(
        make_table_df(spark, "request_log", requests + requests[::5]), bucket
    )
    assert 100 < sum(admitted for _, admitted in expected) < 2900
    assert_same_rows(decisions_df.select("request_id", "admitted"), expected)


def test_token_bucket_state_persists_across_restart_during_overload(spark, tmp_path):
    requests = list(generate_bursty_requests(800))
    bucket = TokenBucket(rate=50, burst=5)
    late_rows = requests[100:400:25]
    for rows in (
        [row for row in requests[:400] if row not in late_rows],
        requests[400:],
        late_rows,
    ):
        append_table_file(tmp_path, "request_log", rows)
        job = Throttler(spark, str(tmp_path / "job"), bucket)
        job.drain(stream_table(spark, str(tmp_path), "request_log"))
        source_rows = pq.read_table(tmp_path / "request_log.parquet").to_pylist()
        decisions_df = job.decisions.read().select("request_id", "admitted")
        assert_same_rows(decisions_df, list(reference_admissions(source_rows, bucket)))


def test_empty_bucket_stays_empty_when_request_rate_equals_refill_rate(spark):
    offsets = [0] * 100 + list(range(20_000, 1_000_000, 20_000)) + [1_000_000] * 10
    requests = [request(n, micros) for n, micros in enumerate(offsets)]
    first_batch_df = throttle(make_table_df(spark, "request_log", requests[:100]))
    state_df = (
        first_batch_df.groupBy("api_key_id")
        .agg({"empty_at": "max"})
        .toDF("api_key_id", "empty_at")
    )
    second_batch_df = throttle(
        make_table_df(spark, "request_log", requests[100:]), starts=state_df
    )
    expected = list(reference_admissions(requests, TokenBucket()))[100:]
    assert_same_rows(second_batch_df.select("request_id", "admitted"), expected)


def test_duplicates_do_not_count_toward_per_minute_rate_limit(spark):
    rows = [request(n, n) for n in range(3)] * 2 + [
        request(n, 60_000_000) for n in range(3, 7)
    ]
    blocked_df = find_rate_limited_requests(
        make_table_df(spark, "request_log", rows), limit=3
    )
    assert to_tuples(blocked_df) == [(6, "k", at(60), 4, 4)]


def test_quota_is_exceeded_at_first_request_over_limit(spark, at_any_scale):
    hour, day = 3_600_000_000, 86_400_000_000
    offsets = [
        *range(20),
        *range(day, day + 20),
        day + hour,
        *range(7 * day, 7 * day + 30 * 9, 9),
    ]
    rows = [request(n, micros) for n, micros in enumerate(offsets)]
    usage_df = compute_quota_usage(
        make_table_df(spark, "request_log", rows * 2), quota=20
    ).orderBy("usage_date")
    assert to_tuples(usage_df.drop("api_key_id", "usage_date")) == [
        (20, 0, False, None, 20),
        (21, 0, True, at(days=1, hours=1), 41),
        (30, 0, True, at(days=7, microseconds=180), 51),
    ]


def test_client_access_supports_country_denylist(spark):
    rows = [
        request(n, n, "10.0.0.1", country=code)
        for n, code in enumerate(["it", "FR", None])
    ]
    clients_df = evaluate_client_access(
        make_table_df(spark, "request_log", rows), ["10.0.0.0/8"], ["IT"], True
    )
    assert dict(to_tuples(clients_df, "country", "allowed")) == {
        "IT": False,
        "FR": True,
        "": True,
    }


@pytest.fixture(scope="module")
def requests_by_site_and_day(data_root):
    table = pq.read_table(
        data_root / "sf0.1/request_log.parquet", filters=[("category", "=", "access")]
    )
    groups = defaultdict(list)
    for row in {row["request_id"]: row for row in table.to_pylist()}.values():
        groups[row["site"], row["requested_at"].date()].append(row)
    return groups


def test_latency_percentiles_are_within_rank_tolerance(
    spark, data_root, requests_by_site_and_day
):
    rows = to_tuples(latency_percentiles(spark, str(data_root / "sf0.1")))
    assert len(rows) == len(requests_by_site_and_day)
    for site, day, count, *estimates, max_duration in rows:
        group = requests_by_site_and_day[site, day]
        durations = [
            row["duration_ms"] for row in group if row["duration_ms"] is not None
        ]
        assert (count, max_duration) == (len(durations), max(durations))
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            assert estimate in durations
            assert sum(d < estimate for d in durations) <= (quantile + 0.005) * count
            assert sum(d <= estimate for d in durations) >= (quantile - 0.005) * count


def test_distinct_clients_are_within_five_percent(
    spark, data_root, requests_by_site_and_day
):
    def get_client_ips(site, last_day, days):
        groups = (
            requests_by_site_and_day.get((site, last_day - timedelta(n)), [])
            for n in range(days)
        )
        return [
            row["client_ip"]
            for group in groups
            for row in group
            if row["client_ip"] is not None
        ]

    rows = to_tuples(distinct_clients(spark, str(data_root / "sf0.1")))
    assert len(rows) == len(requests_by_site_and_day)
    for site, day, count, daily_estimate, weekly_estimate in rows:
        assert count == len(get_client_ips(site, day, 1))
        assert daily_estimate == pytest.approx(
            len(set(get_client_ips(site, day, 1))), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(
            len(set(get_client_ips(site, day, 7))), rel=0.05, abs=2
        )


def test_saved_firewall_model_beats_constant_baseline_on_holdout(
    spark, data_root, tmp_path
):
    request_log_df = read_table(spark, str(data_root / "sf0.01"), "request_log")
    predictions = to_tuples(
        score_firewall(request_log_df, parse_utc("2025-03-29"), str(tmp_path))
    )
    losses = [
        -math.log(p if blocked else 1 - p)
        for _, blocked, p in predictions
        if blocked is not None
    ]

    [metrics] = Table(spark, str(tmp_path / "quality")).read().collect()
    assert metrics.model_log_loss == pytest.approx(sum(losses) / len(losses))
    assert metrics.model_log_loss < 0.9 * metrics.constant_log_loss


@pytest.mark.parametrize(
    "actions", [[], ["Block"] * 3], ids=["no decisions", "one label"]
)
def test_firewall_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, actions
):
    def make_decisions_df(rows):
        return firewall.get_firewall_decisions(
            make_table_df(spark, "request_log", rows)
        )

    training_rows = [
        request(n, n, category="firewall", uri="/a", waf_action=a)
        for n, a in enumerate(actions)
    ]
    model_path = str(tmp_path / "model")
    firewall.train(make_decisions_df(training_rows), model_path)
    [row] = firewall.score(
        make_decisions_df([request(9, 9, category="firewall")]), model_path
    ).collect()
    assert row.blocked is None and 0 < row.block_probability < 1


def test_each_firewall_decision_since_cutoff_is_scored_once(spark, data_root):
    data_dir = data_root / "sf0.001"
    cutoff = parse_utc("2025-03-29 00:00:00")
    decisions_df = read_table(spark, str(data_dir), "request_log").filter(
        "category = 'firewall'"
    )
    holdout_df = decisions_df.filter(decisions_df.requested_at >= cutoff)
    expected = set(
        to_tuples(holdout_df.selectExpr("request_id", "waf_action = 'Block'"))
    )
    predictions = firewall_block_model(spark, str(data_dir)).collect()
    assert expected and sorted(
        (row.request_id, row.blocked) for row in predictions
    ) == sorted(expected)
    assert all(0 < row.block_probability < 1 for row in predictions)
