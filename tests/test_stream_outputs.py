"""Tests for the side outputs of streaming jobs. All messages are synthetic."""

import io
import json
import time
from datetime import date

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from opslake.cli import main
from opslake.objects import LocalObjectStore
from opslake.operators.events import find_workflow_triggers
from opslake.operators.steps import make_row_step, run_step
from opslake.sinks.tables import Table
from opslake.sources.tables import stream_table
from opslake.streaming import folders
from opslake.streaming.alarms import AlarmWatcher
from opslake.streaming.folders import FolderWatcher
from opslake.streaming.messages import MessageFanOut
from opslake.streaming.standard import start_job
from opslake.streaming.traffic import TrafficMetrics
from opslake.streaming.uploads import BlobCopier, BlobMetadata, WorkbookArrivals
from opslake.streaming.windows import MetricWindows
from tests.support import (
    assert_same_rows,
    at,
    call,
    append_table_file,
    read_folder_files,
    make_table_df,
    make_object_event,
    to_tuples,
    upload,
    make_workbook,
    make_zip,
)

SERIES = {"metric_namespace": "db", "metric_name": "cpu"}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a source table and reads it as a stream."""

    def append_and_stream(table_name, rows, **limits):
        append_table_file(tmp_path / "inbox", table_name, rows)
        return stream_table(spark, str(tmp_path / "inbox"), table_name, **limits)

    return append_and_stream


def test_late_arriving_workbook_does_not_overwrite_newer_output(spark, folder, feed):
    def make_workbook_upload(name, second, rows):
        return upload(f"INPUT/excel/{name}", make_workbook({"s": rows}), "etl", second)

    header = ["Nome", "Cognome", "Eta"]
    job = WorkbookArrivals(spark, folder)
    job.drain(
        feed(
            "stored_files",
            [
                make_workbook_upload("a.xlsx", 2, [header, ["New", "B", 20]]),
                make_workbook_upload("e.xlsx", 0, []),
            ],
        )
    )
    job.drain(
        feed(
            "stored_files",
            [
                make_workbook_upload("a.xlsx", 1, [header, ["Old", "B", 20]]),
                make_workbook_upload("b.XLSX", 0, []),
            ],
        )
    )

    assert read_folder_files(job.destination) == {
        "INPUT/lista/a.csv": b"Nome;Cognome;Eta\nNew;B;20\n",
        "OUTPUT/esiti/a.csv": b"nome;cognome;eta\nNew;B;20\n",
    }
    expected_statuses = {
        "processed": "succeeded",
        "no_rows": "failed",
        "not_matched": "skipped",
    }
    assert dict(to_tuples(job.runs.read(), "outcome", "status")) == expected_statuses


def test_polling_copies_watched_folder_with_flattened_paths(spark, tmp_path, folder):
    batches = [
        [upload("a/x", b"newest", "source", 3), upload("gone", None, "source")],
        [upload("b/x", b"older", "source", 1), upload("y", b"elsewhere", "uploads")],
    ]
    for rows in batches:
        append_table_file(tmp_path, "stored_files", rows)
    job = BlobCopier(spark, folder, watched="L3NvdXJjZQ==")
    query = job.poll(str(tmp_path), interval="1 second", max_files=1)
    query.processAllAvailable()
    query.stop()

    assert len(job.log.batches()) == 2
    assert read_folder_files(job.destination) == {"x": b"newest"}
    assert dict(to_tuples(job.copies(), "copied_bytes", "in_destination")) == {
        6: True,
        5: False,
    }
    assert to_tuples(job.failures.read(), "blob_name", "error") == [
        ("gone", "unreadable")
    ]


def test_step_error_is_isolated_to_failing_row(spark):
    def divide(df):
        return df.withColumn("result", (2 / col("id")).cast("string"))

    outcomes = sorted(to_tuples(run_step(spark.range(-1, 3), divide)))
    assert [(n, result) for n, result, error, _ in outcomes if not error] == [
        (-1, "-2.0"),
        (1, "2.0"),
        (2, "1.0"),
    ]
    assert "DIVIDE_BY_ZERO" in outcomes[1][2] and outcomes[1][3] == "error"
    analysis_errors_df = run_step(spark.range(2), lambda df: df.select("absent"))
    assert to_tuples(analysis_errors_df, "status") == [("error",)] * 2


def test_connection_error_in_step_fails_batch(spark):
    def raise_connection_error(_row):
        raise ConnectionError("the store is down")

    with pytest.raises(PythonException, match="the store is down"):
        run_step(spark.range(2), make_row_step(raise_connection_error))


def test_running_jobs_read_files_and_listings_added_after_startup(spark, tmp_path):
    def simulate_upload(key, day):
        listing = {
            "bucket": "files",
            "object_key": key,
            "scan_date": date(2025, 3, day),
        }
        append_table_file(tmp_path, "object_listings", [{**listing, "size_bytes": 1}])
        append_table_file(tmp_path, "stored_files", [upload(key, make_zip(("x", "x")))])
        append_table_file(tmp_path, "storage_events", [make_object_event("files", key)])

    simulate_upload("first.zip", 1)
    job_names = "extraction", "enrichment"
    queries = [
        start_job(spark, n, str(tmp_path), f"{tmp_path}/{n}", "1 second")
        for n in job_names
    ]
    for query in queries:
        query.processAllAvailable()
    simulate_upload("later.zip", 2)
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert (
        to_tuples(Table(spark, f"{tmp_path}/extraction/log").read(), "outcome")
        == [("extracted",)] * 2
    )
    assert (
        to_tuples(Table(spark, f"{tmp_path}/enrichment/enriched").read(), "found")
        == [(True,)] * 2
    )


def test_fan_out_formats_messages_for_each_sink(spark, tmp_path, folder, feed):
    payloads = [
        {"body": "true story"},
        {"message": "m", "sender": ""},
        {"body": {"sender": "s" * 69}},
    ]
    calls = [call("send_message", json.dumps(payload)) for payload in payloads]
    job = MessageFanOut(spark, folder)
    for _ in range(2):
        job.drain(feed("function_calls", calls))

    assert to_tuples(job.table.read(), "status") == [("PROCESSED",)] * 3
    lines = "".join(
        file.read_text() for file in tmp_path.glob("job/queue/*/part-*.json")
    )
    queued = sorted(
        map(json.loads, lines.splitlines()), key=lambda record: record["message_id"]
    )
    assert [record["sender"] for record in queued] == ["System", "s" * 69]
    assert list(queued[0].values())[1:] == [
        "2025-03-09 05:00:00",
        "System",
        "true story",
    ]
    [(body,)] = to_tuples(job.topic.read(), "body")
    assert "true story" in body and body.count("SUCCESS") == 2


def test_failed_sink_does_not_block_other_sinks(spark, tmp_path, folder, feed):
    (tmp_path / "job").mkdir()
    (tmp_path / "job/queue").write_text("a file where the queue's folder should be")
    job = MessageFanOut(spark, folder).drain(
        feed("function_calls", [call("send_message", None)])
    )

    [outcome] = job.outcomes.read().collect()
    assert (outcome.table_status, outcome.queue_status, outcome.topic_status) == (
        "SUCCESS",
        "FAILED",
        "SUCCESS",
    )
    assert outcome.status_code == 207 and outcome.queue_error
    assert "Queue: FAILED" in job.topic.read().first().body


def test_requests_over_ten_minutes_late_are_routed_to_late_table(spark, folder, feed):
    requests = [
        {
            "request_id": n,
            "category": "access",
            "site": "s",
            "requested_at": at(),
            "received_at": at(delay),
        }
        for n, delay in enumerate([600, 600.000001])
    ]
    job = TrafficMetrics(spark, folder).drain(feed("request_log", requests))
    assert to_tuples(job.metrics.read()) == [("s", at(), 1, 0, 0, None)]
    assert to_tuples(job.late_requests.read(), "request_id") == [(1,)]


@pytest.fixture
def rules(spark):
    rule = {
        "rule_name": "busy",
        "statistic": "Average",
        "comparison": "GreaterThanThreshold",
    }
    rule |= {**SERIES, "threshold": 80.0, "period_seconds": 60, "evaluation_periods": 1}
    return make_table_df(spark, "alarm_rules", [rule])


def sample(second, value):
    timestamps = {"measured_at": at(second), "received_at": at(second)}
    return {**SERIES, **timestamps, "resource_name": "r", "metric_value": value}


def test_unordered_stream_notifies_on_flush_and_retracts_invalidated_transitions(
    spark, folder, feed, rules
):
    job = AlarmWatcher(spark, folder, rules)
    job.drain(feed("metric_points", [sample(0, 90.0), sample(3600, 90.0)]))
    job.drain(feed("metric_points", [sample(30, 10.0)])).flush()
    assert to_tuples(job.notifications.read(), "period_start", "new_state") == [
        (at(3600), "ALARM")
    ]
    job.drain(feed("metric_points", [sample(3630, 10.0)])).flush()
    assert_same_rows(job.retractions.read(), job.notifications.read())


def test_notifies_only_finalized_state_transitions_exactly_once(
    spark, folder, feed, rules
):
    job = AlarmWatcher(spark, folder, rules, arrives_in_order=True)

    def process_sample(second, value):
        job.drain(feed("metric_points", [sample(second, value)]))
        return [
            sorted(to_tuples(df, "period_start", "new_state"))
            for df in (job.transitions(), job.notifications.read())
        ]

    assert process_sample(0, 90.0) == [[(at(0), "ALARM")], []]
    assert process_sample(30, 10.0) == [[], []]
    assert process_sample(60, 90.0) == [[(at(60), "ALARM")], []]
    finalized = [(at(60), "ALARM"), (at(120), "OK")]
    assert process_sample(3600, 90.0) == [[*finalized, (at(3600), "ALARM")], finalized]
    assert to_tuples(job.states.read()) == [("busy", "r", at(3600), "ALARM")]
    for _ in range(2):
        job.flush()
    assert_same_rows(job.notifications.read().drop("change_id"), job.transitions())


def test_every_sample_is_counted_in_closed_open_or_late_window(spark, folder, feed):
    def run_job(*seconds):
        job = MetricWindows(spark, folder)
        job.drain(feed("metric_points", [sample(second, 1.0) for second in seconds]))
        return sorted(to_tuples(job.windows(), "window_start", "state", "samples"))

    assert run_job(10, 600) == [(at(0), "open", 1), (at(600), "open", 1)]
    open_windows = [(at(600), "open", 1), (at(900), "open", 1)]
    assert run_job(20, 900) == [(at(0), "closed", 2), *open_windows]
    assert run_job(30) == [(at(0), "closed", 2), (at(0), "late", 1), *open_windows]


def test_running_watcher_recopies_modified_file_and_triggers_downstream_job(
    spark, tmp_path, folder
):
    def write_and_wait(content, min_version):
        LocalObjectStore(spark, f"{tmp_path}/in box").put(
            "a b/.100%.txt", io.BytesIO(content)
        )
        while query.isActive and job.documents.version() < min_version:
            time.sleep(0.2)

    job = BlobMetadata(spark, f"{tmp_path}/metadata")
    watcher = FolderWatcher(spark, folder, f"{tmp_path}/in box", then=job).catch_up()
    query = watcher.start("1 second")
    write_and_wait(b"first", min_version=2)
    write_and_wait(b"ciao", min_version=3)
    query.stop()
    assert sorted(to_tuples(watcher.log.read(), "change_type", "content_bytes")) == [
        ("added", 5),
        ("modified", 4),
    ]
    assert read_folder_files(watcher.destination) == {"a b/.100%.txt": b"ciao"}
    previews = to_tuples(job.documents.read(), "blob_name", "content_preview")
    assert previews == [("a b/.100%.txt", "ciao")]


def test_files_are_processed_exactly_once_after_interrupted_poll(
    spark, tmp_path, folder, crash_before_writing
):
    (tmp_path / "in").mkdir()
    for name in "abc":
        (tmp_path / "in" / name).write_text("")
    with crash_before_writing("taken"):
        FolderWatcher(spark, folder, f"{tmp_path}/in", max_files=2).poll()
    watcher = FolderWatcher(spark, folder, f"{tmp_path}/in", max_files=2).catch_up()
    assert sorted(to_tuples(watcher.log.read(), "object_key", "poll_no")) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_catch_up_lists_files_once_and_retries_failed_copy_last(
    spark, tmp_path, folder, monkeypatch
):
    names = ["%%!b.txt", "%%c.txt", "_d.log"]
    listings = []
    original_scan = folders.scan_folder
    (tmp_path / "in").mkdir()
    for name in names:
        (tmp_path / "in" / name).write_text(name)

    def scan_then_move_file(*args):
        listings.append(original_scan(*args))
        (tmp_path / "in" / names[0]).rename(tmp_path / "away")
        return listings[-1]

    watcher = FolderWatcher(spark, folder, f"{tmp_path}/in", max_files=1)
    with monkeypatch.context() as patch:
        patch.setattr(folders, "scan_folder", scan_then_move_file)
        watcher.catch_up()
    assert (
        len(listings) == 1
        and sorted(read_folder_files(watcher.destination)) == names[1:]
    )
    assert to_tuples(watcher.failures.read(), "object_key", "error") == [
        (names[0], "unreadable")
    ]

    (tmp_path / "away").rename(tmp_path / "in" / names[0])
    (tmp_path / "in/new").write_text("new")
    log = to_tuples(
        watcher.catch_up().log.read().orderBy("poll_no"), "object_key", "change_type"
    )
    assert log == [(name, "added") for name in [*names[1:], "new", names[0]]]
    assert read_folder_files(watcher.destination) == read_folder_files(tmp_path / "in")
