"""Tests for event routing, transformation and matching, request validation and metric baselines."""

import json
import random

from opslake.jobs.deliveries import deliver_events
from opslake.jobs.file_service import prepare_transfers, validate_upload_requests
from opslake.jobs.monitoring import find_anomalies
from opslake.operators.calls import solve_triangles
from opslake.operators.deliveries import DeliveryLimits, pack_deliveries
from opslake.operators.events import route_deliveries, transform_input
from opslake.operators.grants import count_uploads, union_grants_and_uploads
from opslake.operators.routing import match_patterns, match_subscriptions
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table
from tests.support import (
    assert_same_rows,
    at,
    call,
    append_table_file,
    compute_expected_rows,
    make_table_df,
    make_object_event,
    to_tuples,
    upload,
)


def test_null_values_and_null_elements_do_not_match_filters(spark):
    rules = {
        "everything": {"bucket_names": []},
        "any_key": {"key_prefixes": [""]},
        "overlapping": {"key_prefixes": ["a", "a%", None]},
        "only_null": {"bucket_names": [None]},
        "no_wildcards": {"key_prefixes": ["_"]},
    }
    rules_df = make_table_df(
        spark,
        "event_rules",
        [{"rule_name": n, "rule_kind": "pattern", **r} for n, r in rules.items()],
    )
    events_df = make_table_df(
        spark,
        "storage_events",
        [make_object_event("b", "a%b"), make_object_event(None, None)] * 2,
    )
    expected = [
        ("everything", "a%b"),
        ("everything", None),
        ("any_key", "a%b"),
        ("overlapping", "a%b"),
    ]
    assert_same_rows(
        match_patterns(events_df, rules_df).select("rule_name", "object_key"), expected
    )
    assert match_subscriptions(events_df, rules_df).count() == 0


def test_contains_filters_require_top_level_string_in_valid_json(spark):
    rule = {
        "rule_name": "r",
        "rule_kind": "subscription",
        "contains_filters": [{"field": "a.b", "terms": ["É1"]}],
    }
    payloads = [
        '{"a.b": "xé1"}',
        '{"a": {"b": "é1"}}',
        '{"A.B": "é1"}',
        '{"a.b": ["é1"]}',
        '{"a.b": "é1"',
        None,
    ]
    events = [
        make_object_event(None, None, event_source="azure.storage", event_data=text)
        for text in payloads
    ]
    matches_df = match_subscriptions(
        make_table_df(spark, "storage_events", events),
        make_table_df(spark, "event_rules", [rule]),
    )
    assert to_tuples(matches_df, "event_id") == [(events[0]["event_id"],)]


def test_matches_thousands_of_rules(spark, at_any_scale):
    rules = [
        {
            "rule_name": f"r{n}",
            "rule_kind": "pattern",
            "bucket_names": [f"b{n}", f"b{n}", "all"],
        }
        for n in range(2001)
    ]
    events_df = make_table_df(
        spark,
        "storage_events",
        [make_object_event(b, "k") for b in ("b2000", "all", "x")],
    )
    assert (
        match_patterns(events_df, make_table_df(spark, "event_rules", rules)).count()
        == 2002
    )


def test_chunked_delivery_batching_matches_single_pass(spark, at_any_scale):
    rng = random.Random(3)
    sizes = [rng.choice([0, 100, 100, 512, 2000]) for _ in range(304)]
    expected = [[]]
    for event_id, size in enumerate(sizes):
        batch_bytes = sum(sizes[i] for i in expected[-1])
        if expected[-1] and (len(expected[-1]) == 4 or batch_bytes + size > 1024):
            expected.append([])
        expected[-1].append(event_id)
    schema = "rule_name string, received_at int, event_id int, event_bytes long"
    matches_df = spark.createDataFrame(
        [("r", n // 3, n, s) for n, s in enumerate(sizes)], schema
    )
    deliveries_df = pack_deliveries(matches_df, DeliveryLimits(4, 1), chunk_events=7)
    assert_same_rows(
        deliveries_df.select("delivery_no", "events.event_id"),
        list(enumerate(expected, 1)),
    )


def test_rerun_delivers_only_new_events(spark, tmp_path):
    rules_df = make_table_df(
        spark, "event_rules", [{"rule_name": "r", "rule_kind": "subscription"}]
    )
    events = [
        make_object_event(None, None, n, event_source="azure.storage") for n in range(4)
    ]
    outbox = Table(spark, str(tmp_path))
    for count in (3, 4):
        events_df = make_table_df(spark, "storage_events", events[:count] * 2)
        deliver_events(events_df, rules_df, outbox, DeliveryLimits(max_events=2))
    assert_same_rows(
        outbox.read().selectExpr("delivery_no", "size(events)"),
        [(1, 2), (2, 1), (3, 1)],
    )


def test_nested_templates_preserve_types_and_interpolate_strings(spark):
    events_df = make_table_df(
        spark, "storage_events", [make_object_event(None, 'é/"\t')]
    )
    paths = {
        "b": "$.detail.bucket.name",
        "k": "$.detail.object.key",
        "n": "$.detail.object.size",
        "t": "$.event_time",
    }
    template = {
        "file": {"bucket": "<b>", "key": "<k>", "size": "<n>"},
        "note": "<n> at <t> <x>",
        "v": 2,
    }
    [(payload,)] = to_tuples(transform_input(events_df, paths, template), "payload")
    assert payload == (
        '{"file":{"bucket":null,"key":"é/\\"\\t","size":1},'
        '"note":"1 at 2025-03-09T05:00:00Z <x>","v":2}'
    )


def test_dead_letter_age_and_retry_boundaries(spark):
    cases = [
        ("aws.s3", 3600.9, 2, None),
        ("aws.s3", 3601, 3, "expired"),
        ("elsewhere", -0.5, 3, "exhausted"),
        ("azure.storage", 86_400, 29, None),
        ("azure.storage", 0, 30, "exhausted"),
    ]
    events = [
        make_object_event(
            "b", "k", event_source=source, received_at=at(age), failed_attempts=attempts
        )
        for source, age, attempts, _ in cases
    ]
    routed_df = route_deliveries(make_table_df(spark, "storage_events", events))
    assert to_tuples(routed_df, "age_seconds", "reason") == [
        (age // 1, reason) for _, age, _, reason in cases
    ]


def test_counts_uploads_within_grant_window_for_skewed_key(
    spark, tmp_path, at_any_scale
):
    rng = random.Random(6)

    def make_payload():
        return json.dumps(
            {
                "filename": rng.choice(["hot", " hot\n", "", "cold"]),
                "expires_in": rng.randint(0, 9),
            }
        )

    calls = [
        call("presigned_url", make_payload(), rng.randrange(300)) for _ in range(300)
    ]
    events = [
        make_object_event("files", rng.choice(["hot", "", None]), rng.randrange(300))
        for _ in range(300)
    ]
    append_table_file(tmp_path, "function_calls", calls)
    append_table_file(tmp_path, "storage_events", events)
    grants_and_uploads_df = union_grants_and_uploads(
        make_table_df(spark, "function_calls", calls),
        make_table_df(spark, "storage_events", events),
        "files",
    )
    assert_same_rows(
        count_uploads(grants_and_uploads_df),
        compute_expected_rows("upload_grant_match_stream", tmp_path),
    )


def test_upload_requests_are_logged_or_quarantined(spark, tmp_path):
    payloads = [
        '{"filename": "\\u00a0v1..2.txt\\n"}',
        '{"filename": "a", "expires_in": 60.0}',
    ]
    calls_df = make_table_df(
        spark,
        "function_calls",
        [call("presigned_url", payload) for payload in payloads],
    )
    log = OperationLog(spark, str(tmp_path / "log"))
    quarantine = Table(spark, str(tmp_path / "refused"))
    validate_upload_requests(calls_df, log, quarantine)
    [(details,)] = to_tuples(log.table.read(), "details")
    assert details.endswith('"filename":"v1..2.txt","expires_in":3600}')
    assert to_tuples(quarantine.read(), "payload", "reason") == [
        (payloads[1], "bad_expiry")
    ]


def test_manifest_contains_only_ready_transfers(spark, tmp_path):
    # The host and username are dummy values.
    request = {
        "s3_key": "k",
        "sftp_host": "h.example",
        "sftp_username": "u",
        "sftp_remote_path": "/p",
    }
    outcome_by_port = {
        "022": "ready",
        -1: "ready",
        "-1": "bad_port",
        2**31: "bad_port",
        None: "bad_port",
    }
    calls = [
        call("sftp_send", json.dumps({**request, "sftp_port": port}))
        for port in outcome_by_port
    ]
    manifest = Table(spark, str(tmp_path))
    transfers_df = prepare_transfers(
        make_table_df(spark, "function_calls", calls),
        make_table_df(spark, "stored_files", [upload("k", b"")]),
        manifest,
    )
    assert to_tuples(transfers_df.orderBy("call_id"), "outcome") == [
        (outcome,) for outcome in outcome_by_port.values()
    ]
    assert sorted(to_tuples(manifest.read(), "sftp_port", "file_size")) == [
        (-1, 0),
        (22, 0),
    ]


def test_triangle_results_round_half_up(spark):
    cases = {
        (3, 4): (5.0, 12.0, 6.0),
        (5, "12"): (13.0, 30.0, 30.0),
        (0.603, 0.804): (1.01, 2.41, 0.24),
        (2.3, 0.7): (2.4, 5.4, 0.81),
        (-3, 4): (None, None, None),
    }
    calls = [
        call("calculate", json.dumps({"cateto_a": a, "cateto_b": b})) for a, b in cases
    ]
    result_df = solve_triangles(make_table_df(spark, "function_calls", calls)).orderBy(
        "call_id"
    )
    assert to_tuples(result_df, "hypotenuse", "perimeter", "area") == list(
        cases.values()
    )


def test_baselines_fall_back_from_hourly_to_series_to_null(spark, tmp_path):
    def make_samples(name, values, **time_offset):
        series = {"resource_name": name, "metric_namespace": "n", "metric_name": "m"}
        return [
            {**series, "measured_at": at(**time_offset), "metric_value": value}
            for value in values
        ]

    rows = (
        make_samples("a", [0.1] * 30)
        + make_samples("a", [3.2], hours=1)
        + make_samples("new", [5.0])
    )
    rows += make_samples("a", [0.1, 0.2, None], days=1) + make_samples(
        "a", [0.2, 9.0], days=1, hours=1
    )
    rows += make_samples("new", [99.0], days=1)
    baselines = Table(spark, str(tmp_path))
    scored_df = find_anomalies(
        make_table_df(spark, "metric_points", rows), at(days=1), baselines
    )
    assert_same_rows(
        scored_df.select("expected_value", "samples", "anomalies"),
        [(0.1, 2, 1), (0.2, 2, 1), (None, 1, None)],
    )
    assert_same_rows(
        baselines.read().select("hour_of_day", "training_samples"),
        [(5, 30), (None, 31)],
    )
