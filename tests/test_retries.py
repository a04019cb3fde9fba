"""Tests for event delivery retries across micro-batches and restarts."""

import time
import uuid
from datetime import UTC, datetime

from opslake.operators.events import RetryPolicy
from opslake.sources.tables import stream_table
from opslake.streaming.retries import Backoff, EventRetrier
from opslake.streaming.standard import as_recorded
from opslake.streaming.state import read_state
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    make_table_df,
    make_object_event,
    to_tuples,
)


def event(event_id, offset_seconds, failed_attempts=0, **overrides):
    row = make_object_event(
        "b", event_id, offset_seconds - 1, failed_attempts=failed_attempts, **overrides
    )
    return {**row, "event_id": event_id}


def test_retries_respect_backoff_and_each_attempt_runs_once(
    spark, tmp_path, two_partitions, crash_before_writing
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def deliver(payload, attempt_no):
        (
            calls_dir
            / f"{payload['detail']['object']['key']} {attempt_no} {uuid.uuid4()}"
        ).touch()
        if payload["event_id"] == "down":
            raise ConnectionError("no route")
        return as_recorded(payload, attempt_no)

    def make_job():
        policy = RetryPolicy(max_age_seconds=100, max_attempts=4)
        return EventRetrier(
            spark, str(tmp_path / "job"), deliver, {}, policy, Backoff(10, 3, 40)
        )

    def run_batch(*events):
        append_table_file(tmp_path, "storage_events", events)
        return make_job().drain(stream_table(spark, str(tmp_path), "storage_events"))

    expired = event("old", 0, event_time=at(-101))
    expiring = event("aging", 0, 9, event_time=at(-90))
    first_job = run_batch(
        event("slow", 0, 2), event("slow", 0, 2), expired, expiring, event("down", 10)
    )
    assert (
        first_job.attempts().count() == 6
        and to_tuples(first_job.delivered.read()) == []
    )
    with crash_before_writing("delivered"):
        run_batch(event("slow", 0, 2), event("fine", 40))
    restarted_job = run_batch(expired).advance(until=at(89))
    assert restarted_job.attempts().filter("event_id = 'down'").count() == 3
    restarted_job.compact()

    attempts_df = make_job().advance().advance().attempts()
    expected = {
        "slow": [(0, "retry"), (10, "retry"), (40, "delivered")],
        "old": [(0, "expired")],
        "aging": [(0, "retry"), (10, "retry"), (40, "expired")],
        "down": [(10, "retry"), (20, "retry"), (50, "retry"), (90, "exhausted")],
        "fine": [(40, "delivered")],
    }
    expected_rows = [
        (e, n, at(s), outcome)
        for e in expected
        for n, (s, outcome) in enumerate(expected[e], 1)
    ]
    assert_same_rows(
        attempts_df.select("event_id", "attempt_no", "due_at", "outcome"), expected_rows
    )
    actual_calls = sorted(path.name.split()[:2] for path in calls_dir.iterdir())
    assert actual_calls == sorted(
        [event_id, str(n)]
        for event_id, n, _, outcome in expected_rows
        if outcome != "expired"
    )

    assert sorted(to_tuples(restarted_job.delivered.read(), "event_id")) == [
        ("fine",),
        ("slow",),
    ]
    dead_letters_df = restarted_job.dead_letters.read()
    failed_events_df = make_table_df(
        spark, "storage_events", [expired, expiring, event("down", 10)]
    )
    assert_same_rows(
        dead_letters_df.select(*failed_events_df.columns), failed_events_df
    )
    assert ("exhausted", "ConnectionError: no route") in to_tuples(
        dead_letters_df, "reason", "error"
    )


def test_events_are_deduplicated_after_state_eviction(spark, tmp_path, two_partitions):
    def run_batch(*events):
        append_table_file(tmp_path, "storage_events", events)
        job = EventRetrier(
            spark, str(tmp_path / "job"), as_recorded, {}, RetryPolicy(1)
        )
        job.drain(stream_table(spark, str(tmp_path), "storage_events"))
        state_keys = to_tuples(read_state(spark, job.folder).select("key.event_id"))
        return state_keys, sorted(to_tuples(job.delivered.read(), "event_id"))

    now = datetime.now(UTC)
    first_event = event("first", 0, event_time=now, received_at=now)
    assert run_batch(first_event, first_event) == ([("first",)], [("first",)])
    time.sleep(2)
    assert run_batch(event("second", 0))[0] == [("second",)]
    assert run_batch(first_event)[1] == [("first",), ("second",)]
