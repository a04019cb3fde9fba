"""Tests for the content and timing of low-latency alarms across micro-batches and restarts."""

import random

import pytest

from opslake.sources.tables import read_table, stream_table
from opslake.streaming.prompt_alarms import LowLatencyAlarms
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    compute_expected_rows,
    to_tuples,
)

SERIES = {"metric_namespace": "db", "metric_name": "cpu"}
RULE = {
    **SERIES,
    "comparison": "GreaterThanThreshold",
    "statistic": "Average",
    "threshold": 50.0,
}


def sample(offset_seconds, value, received=None, resource="r"):
    timestamps = {
        "measured_at": at(offset_seconds),
        "received_at": at(offset_seconds if received is None else received),
    }
    return {**SERIES, **timestamps, "resource_name": resource, "metric_value": value}


def rule(name, period_seconds, num_periods):
    return {
        **RULE,
        "rule_name": name,
        "period_seconds": period_seconds,
        "evaluation_periods": num_periods,
    }


@pytest.fixture
def run(spark, tmp_path, two_partitions):
    """Return a function that appends samples and drains the stream with a new job instance."""

    def run_batch(*samples):
        append_table_file(tmp_path, "metric_points", samples)
        rules_df = read_table(spark, str(tmp_path), "alarm_rules")
        job = LowLatencyAlarms(spark, f"{tmp_path}/job", rules_df)
        return job.drain(stream_table(spark, str(tmp_path), "metric_points"))

    return run_batch


def test_state_change_is_emitted_in_next_period_and_corrected_by_late_data(
    tmp_path, run
):
    def run_and_collect(*samples):
        job = run(*samples)
        last_batch_df = job.messages.read_batches(job.messages.batches()[-1:])
        return to_tuples(last_batch_df, "period_start", "action"), to_tuples(
            job.notifications(), "status"
        )

    append_table_file(tmp_path, "alarm_rules", [rule("busy", 60, 1)])
    assert run_and_collect(sample(0, 90.0)) == ([], [])
    assert run_and_collect(sample(60, 10.0)) == ([(at(0), "notify")], [("confirmed",)])
    assert run_and_collect(sample(1, 0.0, received=61)) == (
        [(at(0), "withdraw")],
        [("withdrawn",)],
    )
    assert run_and_collect(sample(2, 99.0, received=62)) == (
        [(at(0), "reinstate")],
        [("confirmed",)],
    )


def test_notifications_are_unaffected_by_batching_and_crash_recovery(
    tmp_path, run, crash_before_writing
):
    rng, samples = random.Random(6), []
    for _ in range(500):
        offset_seconds = 30 * rng.randrange(150)
        delay = rng.choice([0, 0, 30, 60, 900])
        value = rng.choice([None, 0.0, 70.0, 100.0])
        samples.append(
            sample(offset_seconds, value, offset_seconds + delay, rng.choice("aab"))
        )
    samples.sort(key=lambda row: row["received_at"])
    append_table_file(
        tmp_path, "alarm_rules", [rule("quick", 60, 1), rule("slow", 120, 2)]
    )
    run(*samples[:200])
    with crash_before_writing("statuses"):
        run(*samples[200:350])
    job = run(*samples[350:]).flush()
    job.compact()
    job.flush()

    expected = compute_expected_rows("alarm_retractions_stream", tmp_path)
    assert set(expected["status"].to_pylist()) == {"confirmed", "missed", "withdrawn"}
    assert_same_rows(job.notifications(), expected)
    notify_rows = to_tuples(
        job.messages.read().filter("action = 'notify'").drop("action")
    )
    assert len(set(notify_rows)) == len(notify_rows) and {
        r[:4] for r in to_tuples(expected)
    } <= {*notify_rows}
