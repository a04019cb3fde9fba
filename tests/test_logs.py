"""Tests for access logs, retention, message templates and lineage, using synthetic log lines."""

import json
import random
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from opslake.jobs.housekeeping import (
    AccessLog,
    Queue,
    RetainedLog,
    purge_log,
    trim_queues,
)
from opslake.operators.lineage import find_descendants
from opslake.operators.logs import find_latest_matches, filter_requests_by_field
from opslake.operators.templates import count_templates
from opslake.plans.calls import operation_log_append
from opslake.plans.common import NOW
from opslake.plans.logs import error_message_templates
from opslake.plans.tables import document_collection_insert
from opslake.sinks.tables import Table
from opslake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    read_folder_files,
    make_table_df,
    to_tuples,
)


def lines(spark, messages, log_group="/apis/a", first_id=0):
    rows = [
        {
            "line_id": n,
            "log_group": log_group,
            "logged_at": at(n),
            "received_at": at(n),
            "message": message,
        }
        for n, message in enumerate(messages, first_id)
    ]
    return make_table_df(spark, "log_lines", rows * 2)


def make_access_line(**overrides):
    return json.dumps(
        {
            "requestId": "r",
            "requestTime": "01/Mar/2025:00:30:00 +0100",
            "status": "200",
            **overrides,
        }
    )


def test_each_access_line_is_parsed_or_quarantined_exactly_once(spark, tmp_path):
    expected_reasons = {
        make_access_line()[:-1]: "bad_json",
        f"[{make_access_line()}]": "bad_json",
        make_access_line(requestId="-"): "missing_request_id",
        make_access_line(requestTime="31/Feb/2025:00:00:00 +0000"): "bad_time",
        make_access_line(requestTime="01/Foo/2025:00:00:00 +0000"): "bad_time",
        make_access_line(requestTime="1/Mar/2025:00:00:00 +0000"): "bad_time",
        make_access_line(status="2000"): "bad_status",
    }
    log = AccessLog(spark, str(tmp_path))
    for _ in range(2):
        log.ingest(
            lines(spark, [*expected_reasons, make_access_line(responseLength="+1")])
        )

    assert_same_rows(
        log.quarantine.read().select("message", "reason"),
        list(expected_reasons.items()),
    )
    assert to_tuples(log.requests.read(), "status", "response_length", "caller") == [
        (200, None, None)
    ]
    assert any(tmp_path.glob("requests/*/request_date=2025-02-28"))


def test_field_filter_matches_strings_and_numbers_and_respects_start_time(spark):
    statuses = ["500", 500, 500.0, "500.0", "5000", [500]]
    logs_df = lines(
        spark,
        [
            *(make_access_line(status=s) for s in statuses),
            make_access_line(responseLength="500"),
        ],
    )
    assert sorted(
        to_tuples(filter_requests_by_field(logs_df, "status", 500), "line_id")
    ) == [(0,), (1,), (2,)]
    assert to_tuples(
        filter_requests_by_field(logs_df, "status", 500, since=at(2)), "line_id"
    ) == [(2,)]


def test_find_latest_matches_supports_limit_above_1000(spark):
    matches_df = find_latest_matches(
        lines(spark, ["ERROR"] * 1100), "ERROR", at(), at(2000), limit=1001
    )
    assert sorted(to_tuples(matches_df, "position", "line_id")) == [
        (n, 1100 - n) for n in range(1, 1002)
    ]


def test_purge_is_idempotent(spark, tmp_path):
    logs_df = lines(spark, ["é", "kept"], "/functions/f").union(
        lines(spark, ["kept"], "/traces/t", -9)
    )
    log = RetainedLog(spark, str(tmp_path))
    now = at(1, days=7)
    report_df = purge_log(logs_df, log, now)
    assert_same_rows(
        report_df,
        [("/functions/f", 7, 1, 1, 2, at(1)), ("/traces/t", 30, 1, 0, 0, at(-9))],
    )
    assert to_tuples(purge_log(log.read(), log, now), "purged_lines") == [(0,), (0,)]
    assert to_tuples(log.read(), "message") == [("kept",), ("kept",)]
    files_before = read_folder_files(tmp_path / "lines")
    log.purge(at(2, days=7))
    assert to_tuples(log.read(), "log_group") == [("/traces/t",)]
    assert read_folder_files(tmp_path / "lines").items() >= files_before.items()


def test_purged_lines_remain_only_in_removable_partitions(spark, data_root, tmp_path):
    log = RetainedLog(spark, str(tmp_path))
    log.append(read_table(spark, str(data_root / "sf0.001"), "log_lines"))
    all_lines_df = log.read()
    for now in (
        NOW - timedelta(hours=15),
        NOW - timedelta(hours=9),
        NOW - timedelta(days=9),
    ):
        log.purge(now)
    retained_df = all_lines_df.filter(
        log.retention.expiry() >= lit(NOW - timedelta(hours=9))
    )
    assert 0 < retained_df.count() < all_lines_df.count()

    removable_paths = tuple(log.removable_paths())
    live_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if not str(file).startswith(removable_paths)
    ]
    live_rows = [
        row
        for file in live_files
        for row in to_tuples(pq.ParquetFile(file).read(), "line_id")
    ]
    assert_same_rows(live_rows, retained_df.select("line_id"))
    assert_same_rows(log.read(), retained_df)


def test_trim_queues_drops_expired_and_future_entries(spark, tmp_path):
    entries_df = (
        lines(spark, "abcd").distinct().withColumn("entered_at", col("logged_at"))
    )
    report_df = trim_queues(
        [Queue("q", entries_df, timedelta(seconds=1))], at(2), str(tmp_path)
    )
    assert to_tuples(report_df) == [("q", at().date(), 2, 1, at(1))]
    assert sorted(to_tuples(Table(spark, str(tmp_path / "q")).read(), "message")) == [
        ("b",),
        ("c",),
    ]


def test_similar_messages_share_a_template(spark):
    messages = [
        *(
            f"[ERROR] table {name} refused row {n}"
            for n, name in enumerate(["stock", "sales", "meters"])
        ),
        "[ERROR] read capacity used up",
        "[ERROR] write capacity used up",
        "0a1b-00-00ff\t[ERROR] object in/a_1.zip is gone\n  in step 1\n  in step 2",
        "[ERROR] object b/c is gone",
        "[ERROR] object b/c is gone\n  in step 7\ncaused by timeout 9",
        "[ERROR] host a.example (10.0.0.1) can't find 'my sheet' for 3f2a77b0-11 after 2.5ms",
        "[error] not tagged",
    ]
    counts_df = count_templates(lines(spark, messages, "/functions/f"))
    assert dict(to_tuples(counts_df, "template", "error_lines")) == {
        "[ERROR] table <word> refused row <number>": 3,
        "[ERROR] read capacity used up": 1,
        "[ERROR] write capacity used up": 1,
        "[ERROR] object <path> is gone": 2,
        "[ERROR] object <path> is gone\ncaused by timeout <number>": 1,
        "[ERROR] host <name> (<address>) can't find <text> for <id> after <number>ms": 1,
    }


def test_templates_have_low_cardinality_and_cover_all_error_lines(spark, data_root):
    log_rows = to_tuples(
        pq.read_table(data_root / "sf0.1/log_lines.parquet"),
        "line_id",
        "log_group",
        "message",
    )
    error_ids = {
        n
        for n, group, message in log_rows
        if group.startswith("/functions/") and "[ERROR]" in message
    }
    counts = to_tuples(
        error_message_templates(spark, str(data_root / "sf0.1")),
        "template",
        "error_lines",
    )
    assert sum(count for _, count in counts) == len(error_ids)
    assert len({template for template, _ in counts}) < len(error_ids) / 100


def test_lineage_finds_shortest_paths_through_chains_merges_and_cycles(
    spark, at_any_scale
):
    rng = random.Random(4)
    edges = {(f"n{rng.randrange(60)}", f"n{rng.randrange(8, 60)}") for _ in range(90)}
    edges |= {(f"chain{n}", f"chain{n + 1}") for n in range(100)} | {
        ("chain100", "n20")
    }
    edges |= {
        ("ring0", "ring1"),
        ("ring1", "ring2"),
        ("ring2", "ring0"),
        ("ring2", "n21"),
    }
    edges = sorted((parent, child) for parent, child in edges if parent != child)
    children = defaultdict(set)
    for parent, child in edges:
        children[parent].add(child)

    expected = []
    for root in set(children) - {child for _, child in edges}:
        visited, frontier, hops = set(), {root}, 0
        while (
            frontier := {child for node in frontier for child in children[node]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(root, node, hops) for node in frontier]
    assert_same_rows(
        find_descendants(spark.createDataFrame(edges, "parent string, child string")),
        expected,
    )


def test_every_distinct_call_is_appended_to_the_operation_log(spark, data_root):
    data_dir = data_root / "sf0.01"
    calls = {
        row["call_id"]: row
        for row in pq.read_table(data_dir / "function_calls.parquet").to_pylist()
    }
    initial_count = len(pq.read_table(data_dir / "operation_log.parquet"))
    entries = to_tuples(operation_log_append(spark, str(data_dir)))

    assert sorted(entry[0] for entry in entries) == sorted(calls)
    assert len({entry[1] for entry in entries}) == len(calls)
    for call_id, entry_id, epoch_seconds, operation, outcome, log_entries in entries:
        name, called_at, payload = (
            calls[call_id][c] for c in ("function_name", "called_at", "payload")
        )
        assert re.fullmatch(
            f"{name}-{called_at:%Y-%m-%dT%H:%M:%S.%f}-[0-9a-f]{{8}}", entry_id
        )
        assert epoch_seconds == Decimal(f"{called_at.timestamp():.6f}")
        assert (operation, log_entries) == (name, initial_count + len(calls))
        assert (outcome == "success") == is_json_object(payload)


def is_json_object(text):
    try:
        return isinstance(json.loads(text or ""), dict)
    except ValueError:
        return False


def test_inserted_notes_preserve_content_and_have_unique_stable_ids(spark, data_root):
    notes_df = document_collection_insert(spark, str(data_root / "sf0.001"))
    documents = pq.read_table(data_root / "sf0.001/documents.parquet")
    assert_same_rows(
        notes_df.select("doc_id", "testo", "fonte"),
        documents.select(["doc_id", "text", "source"]),
    )
    assert len(set(to_tuples(notes_df.dropna(subset="note_id"), "note_id"))) == len(
        documents
    )
    assert_same_rows(
        notes_df.select("doc_id", "note_id"), notes_df.select("doc_id", "note_id")
    )
    assert set(to_tuples(notes_df, "tipo", "creato_il")) == {
        ("annotazione", "2025-04-01T00:00:00+00:00")
    }
