"""Tests for tables, file storage, the operation log and the catalog."""

import io
import json
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_micros, timestamp_seconds

from opslake import storage
from opslake.objects import LocalObjectStore
from opslake.sinks.catalog import Database, count_collection_rows
from opslake.sinks.files import write_delimited, write_files
from opslake.sinks.keyed import LatestTable, AggregateTable
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import DeduplicatedTable, Table, TableNotFound
from opslake.sources.delimited import read_records
from opslake.sources.feeds import read_text_lines
from opslake.sources.folders import read_uploads, scan_folder
from tests.support import (
    assert_same_rows,
    count_files_read,
    read_folder_files,
    get_physical_plan,
    settings,
    to_tuples,
)


def ids(df):
    return sorted(row[0] for row in to_tuples(df, "id"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(TableNotFound):
        table.read()
    table.append(spark.range(2), "first")
    assert ids(table.append(spark.range(5, 9), "first")) == [0, 1]

    failing_df = spark.range(10, 20, numPartitions=5).filter(
        "assert_true(id < 19) IS NULL"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "second")
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3), "second")
    assert ids(table.read()) == [0, 1, 2]


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["odd"])
    snapshot_df = table.append(spark.range(4).withColumn("odd", col("id") % 2))
    table.replace(table.read().filter("odd = 1"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2, 3], [1, 3])
    assert [Path(path).is_dir() for path in table.obsolete_paths()] == [True]
    table.replace(table.read().filter("false"))
    assert Table(spark, str(tmp_path)).read().columns == ["id", "odd"]


def test_compaction_merges_batches_and_retains_batch_ids(spark, tmp_path):
    totals = AggregateTable(spark, str(tmp_path), ["id"], {"n": F.sum})

    def merge_batches(*batches):
        for batch in batches:
            totals.merge(
                spark.range(2, numPartitions=1).withColumn("n", lit(batch)), f"b{batch}"
            )

    merge_batches(1, 2, 3, 2)
    totals.compact()
    first_path, _second_path = totals.obsolete_paths()
    shutil.rmtree(first_path)
    merge_batches(1, 4)
    assert_same_rows(totals.read(), [(0, 10), (1, 10)])
    assert len({Path(file).parent for file in totals.read().inputFiles()}) == 2
    assert len(totals.obsolete_paths()) == 2


def test_time_range_read_prunes_non_overlapping_weeks(spark, tmp_path):
    table = Table(spark, str(tmp_path), time="at")
    day_micros = 86_400_000_000
    for start in (0, 7, 14):
        days_df = spark.range(start, start + 7, 1, 1)
        table.append(days_df.withColumn("at", timestamp_micros(col("id") * day_micros)))
    table.append(table.read().filter("false"))
    range_df = table.read(since=12 * day_micros, until=13 * day_micros)
    assert (ids(range_df), count_files_read(range_df)) == ([12, 13], 1)
    assert (
        ids(table.read(since=20 * day_micros)) == [20]
        and ids(table.read(since=20 * day_micros + 1)) == []
    )


def test_key_lookup_reads_only_matching_shards(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path), ["id"], ["version"], shards=8)
    for version in (1, 2):
        table.merge(spark.range(200).withColumn("version", lit(version)))
    matched_df = table.read_matching(spark.range(7, 8))
    assert (
        to_tuples(matched_df),
        count_files_read(matched_df),
        count_files_read(table.read()),
    ) == ([(7, 2)], 2, 16)


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path), ["id"], ["version"])
    table.merge(
        spark.sql("VALUES (1, 5, 'kept'), (2, 1, 'old') AS t(id, version, note)")
    )
    updates_df = spark.sql(
        "VALUES (1, 4, 'late'), (2, 2, NULL), (3, 0, 'new') AS t(id, version, note)"
    )
    assert ids(table.winners(updates_df)) == [2, 3]
    table.merge(updates_df)
    assert_same_rows(table.read(), [(1, 5, "kept"), (2, 2, None), (3, 0, "new")])


def test_deduplicated_table_stores_each_key_once(spark, tmp_path):
    def make_batch(*keys):
        df = spark.range(1).select(explode(lit(list(keys))).alias("id"))
        return df.withColumn("received_at", timestamp_seconds("id"))

    table = DeduplicatedTable(spark, str(tmp_path), "id")
    table.append_unseen(make_batch(1, 1, 5))
    assert ids(table.append_unseen(make_batch(5, 3, 3, 9), "again")) == [3, 9]
    assert ids(table.append_unseen(make_batch(5, 3, 3, 9), "again")) == [3, 9]
    assert ids(table.read()) == [1, 3, 5, 9]


def test_object_keys_round_trip_without_escaping_store_root(spark, tmp_path):
    keys = [
        "a b/100%.txt",
        ".hidden/_x",
        "../up",
        "/abs",
        "d//e/",
        "%%x",
        "雲/n\0l",
        "z.gz",
        "a/b/c/d/e",
    ]
    store_dir = tmp_path / "the store"
    files_df = spark.createDataFrame(
        [(key, key.encode()) for key in keys], "key string, content binary"
    )
    assert write_files(files_df, str(store_dir)).dropna().count() == 0
    assert all(path.startswith("the store/") for path in read_folder_files(tmp_path))
    assert read_folder_files(store_dir)["z.gz"] == b"z.gz"

    listing_df = scan_folder(spark, str(store_dir), entries_per_visit=2)
    assert_same_rows(
        listing_df.drop("last_modified"), [(key, len(key.encode())) for key in keys]
    )
    assert_same_rows(
        read_uploads(spark, str(store_dir)).select("object_key", "content"), files_df
    )


@pytest.mark.parametrize("step", [1, -1])
def test_long_keys_and_file_directory_collisions_round_trip(spark, tmp_path, step):
    long_name = "é" * 150
    keys = [
        "a",
        "a/b",
        "a/b/c",
        "a/",
        long_name,
        f"{long_name}/{long_name}",
        f"{long_name}x",
        "x" * 255,
        "x" * 255 + "/y",
    ]
    store = LocalObjectStore(spark, str(tmp_path))
    for content in (b"old", b"new"):
        assert not any(
            store.put(key, io.BytesIO(content + key.encode())) for key in keys[::step]
        )
    stored_df = read_uploads(spark, str(tmp_path)).select("object_key", "content")
    assert_same_rows(stored_df, [(key, b"new" + key.encode()) for key in keys])


def test_key_exceeding_max_path_length_does_not_block_other_writes(spark, tmp_path):
    expected_errors = {"x" * 5000: "unwritable_key", "fine": None}
    files_df = spark.createDataFrame(
        [(key, b"x") for key in expected_errors], "key string, content binary"
    )
    assert dict(to_tuples(write_files(files_df, str(tmp_path)))) == expected_errors
    assert read_folder_files(tmp_path) == {"fine": b"x"}


def test_large_delimited_output_is_one_sorted_file_replaced_on_rewrite(spark, tmp_path):
    for last_record in (250_001, 4):
        records_df = spark.range(1, last_record + 1).selectExpr(
            "'f.csv' AS key",
            "array('n') AS header",
            "id AS record_no",
            "array(string(id)) AS fields",
        )
        write_delimited(records_df, str(tmp_path), ";")
        expected = "".join(f"{line}\n" for line in ["n", *range(2, last_record + 1)])
        assert read_folder_files(tmp_path) == {"f.csv": expected.encode()}


def test_reads_records_across_file_split_boundaries(spark, tmp_path, at_any_scale):
    templates = [
        '{0};"x\r\n""{0}""\n\n;"',
        "{0};é",
        '{0};5" pipe',
        '"\n";"\n"',
        '"a"b"{0}',
    ]
    records = ["a;b", *(templates[n % 5].format(n) for n in range(200)), "", "z;"]
    (tmp_path / "_sub dir").mkdir()
    (tmp_path / "_sub dir/.100%+.csv").write_bytes("\r\n".join(records).encode())
    (tmp_path / "a {b}+%20.csv").write_bytes("\r\n".join(records).encode())
    # Synthetic input: the second record is invalid UTF-8 and the third has an unclosed quote.
    (tmp_path / "bad.csv").write_bytes(b'a\n\xff\n"open\nrest\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "401"}):
        actual_df = read_records(spark, str(tmp_path), ";", "in/", split_bytes=97)
    keys = "in/_sub dir/.100%+.csv", "in/a {b}+%20.csv"
    expected = [
        (key, n, text, None) for key in keys for n, text in enumerate(records, 1)
    ]
    bad_file_records = [
        (1, "a", None),
        (2, None, "bad_encoding"),
        (3, None, "unclosed_quote"),
    ]
    assert_same_rows(
        actual_df,
        [*expected, *(("in/bad.csv", *record) for record in bad_file_records)],
    )


def test_reads_lines_from_all_files_and_uses_native_reader_for_regular_names(
    spark, tmp_path
):
    input_dir = tmp_path / "in [1]"
    regular_keys = ["a.log", "d=1/%%!b.txt", "%%c.txt"]
    special_keys = [
        "_b.log",
        ".d/e",
        "f:g",
        "h.gz",
        "i._COPYING_",
        "a.log/j",
        "../k",
        "雲",
        "\ufeff",
    ]

    def check_round_trip(keys):
        for key in keys:
            LocalObjectStore(spark, str(input_dir)).put(
                key, io.BytesIO(f"{key}\r\n\nend".encode())
            )
        lines_df = read_text_lines(spark, str(input_dir)).select("message")
        assert_same_rows(
            lines_df, [(line,) for key in keys for line in (key, "", "end")]
        )
        return lines_df

    check_round_trip([])
    assert "Arrow" not in get_physical_plan(check_round_trip(regular_keys))
    check_round_trip(regular_keys + special_keys)


def test_batch_replay_is_idempotent_after_many_writes(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(1), "early")
    marker = json.loads((tmp_path / "_batches/early.json").read_text())
    for version in range(2, 300):
        batch_dir = f"table-batch={version}"
        new_marker = marker | {
            "number": version,
            "batch": f"b{version}",
            "folder": batch_dir,
        }
        (tmp_path / batch_dir).mkdir()
        (tmp_path / f"_batches/b{version}.json").write_text(json.dumps(new_marker))
    table = Table(spark, str(tmp_path))
    assert ids(table.append(spark.range(5), "early")) == [0]
    assert table.version() == 299 and ids(table.read()) == [0]


def test_deduplicating_old_record_does_not_scan_intervening_weeks(spark, tmp_path):
    def make_batch(*weeks):
        df = spark.range(1, numPartitions=1).select(
            explode(lit(list(weeks))).alias("id")
        )
        return df.withColumn("received_at", timestamp_seconds(col("id") * 7 * 86_400))

    table = DeduplicatedTable(spark, str(tmp_path), "id")
    for week in range(0, 21, 3):
        table.append(make_batch(week, week + 1, week + 2))
    unseen_df = table.unseen(make_batch(1, 21))
    assert ids(unseen_df) == [21] and count_files_read(unseen_df) == 1
    assert ids(table.read()) == list(range(21))


def test_user_column_does_not_collide_with_internal_columns(spark, tmp_path):
    stored_df = Table(spark, str(tmp_path)).append(spark.sql("SELECT 'mine' AS _part"))
    assert to_tuples(stored_df) == [("mine",)]


def test_log_entry_ids_are_unique_within_timestamp_and_across_writes(spark, tmp_path):
    log = OperationLog(spark, str(tmp_path))
    entries_df = spark.range(150_000).selectExpr(
        "'scan' AS operation",
        "timestamp_micros(1740816309120000) AS at",
        "to_json(struct(id % 100000)) AS details",
        "'success' AS outcome",
    )
    assert log.append(entries_df) and log.append(entries_df)
    stored_df = log.table.read()
    assert stored_df.select("entry_id").distinct().count() == 300_000
    assert re.fullmatch(
        r"scan-2025-03-01T08:05:09\.120000-[0-9a-f]{8}", stored_df.first().entry_id
    )


def test_log_write_failure_is_reported_but_not_raised(spark, tmp_path, caplog):
    (tmp_path / "taken").write_text("")
    assert not OperationLog(spark, str(tmp_path / "taken")).note("scan")
    assert "could not write to the operation log" in caplog.text

    log = OperationLog(spark, str(tmp_path / "log"))
    assert log.note("scan", error="no bucket")
    assert to_tuples(log.table.read(), "details", "outcome") == [
        ('{"error":"no bucket"}', "error")
    ]


def test_collections_are_created_appended_to_listed_and_dropped(spark, tmp_path):
    database = Database(spark, "catalog_test", str(tmp_path / "it's here"))
    for _ in range(2):
        database.insert("notes", spark.range(15))
    database.append("drafts", spark.range(1))
    for _ in range(2):
        database.drop("drafts")

    assert to_tuples(count_collection_rows(spark, {"db": database})) == [
        ("db", "notes", 30)
    ]
    assert len(set(to_tuples(database.read("notes"), "_id"))) == 30
    assert_same_rows(database.read("notes"), database.read("notes"))
    preview = [
        json.loads(text) for (text,) in to_tuples(database.preview("notes", limit=99))
    ]
    assert len(preview) == 20 and set(preview[0]) == {"id", "_id"}
    assert to_tuples(database.preview("drafts")) == []
    assert any(Path(tmp_path).rglob("drafts-*/*.parquet"))
    with pytest.raises(ValueError):
        database.drop("notes`; --")
