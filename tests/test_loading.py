"""Tests for loading files into tables and paginating table reads."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, struct
from opslake.jobs.loading import TableLoader, load_archived_files
from opslake.jobs.pages import PageRequest, read_page
from opslake.operators.paging import page_by_cursor, page_by_offset, serve_pages
from opslake.operators.shaping import stringify
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table, TableNotFound
from tests.support import (
    assert_same_rows,
    make_table_df,
    records,
    to_tuples,
    upload,
    make_workbook,
    make_zip,
)


def test_each_file_loads_atomically(spark, tmp_path):
    files = {
        "imports/t/0.csv": ("bad_header", ["a,ID", "1,2"]),
        "imports/t/1.csv": ("value_too_long", [" A ,b", "fine,fine", f"x,{'y' * 256}"]),
        "imports/t/2.csv": (
            "loaded",
            ["b,a", '"1,""",', "", "short", f"{'y' * 256},,", " 2, 2"],
        ),
        "imports/t/3.csv": ("unknown_column", ["a,c", "1,2"]),
        "imports/t/4.csv": ("loaded", ["b", "é" * 255, "", '""']),
        "imports/t/5.csv": ("bad_header", ["﻿a,b", "1,2"]),
        "imports/t/6.csv": ("bad_header", ["", "1"]),
        "imports/2t/a.csv": ("bad_table", ["a", "1"]),
        "imports/only_header.csv": ("loaded", ["z"]),
    }
    rows = [row for key, (_, lines) in files.items() for row in records(key, *lines)]
    loader = TableLoader(spark, str(tmp_path))
    loader.load_delimited(make_table_df(spark, "csv_records", rows))

    loaded_df = loader.read("t")
    assert loaded_df.columns == ["id", "a", "b", "created_at"]
    expected = [(1, "", '1,"'), (2, " 2", " 2"), (3, None, "é" * 255), (4, None, "")]
    assert_same_rows(loaded_df.drop("created_at"), expected)
    assert loader.read("imported_data").count() == 0
    outcomes_df = loader.files.read()
    assert dict(to_tuples(outcomes_df, "object_key", "outcome")) == {
        k: v[0] for k, v in files.items()
    }
    assert (
        dict(to_tuples(outcomes_df, "object_key", "rows_skipped"))["imports/t/2.csv"]
        == 3
    )


@pytest.mark.parametrize("failing_table", ["files", "rows"])
def test_restart_loads_each_file_once_with_sequential_ids(
    spark, tmp_path, crash_before_writing, failing_table
):
    first_batch = records("imports/t/b.csv", "x,y", "1,2", "3,4")
    loader = TableLoader(spark, str(tmp_path))
    with crash_before_writing(failing_table):
        loader.load_delimited(make_table_df(spark, "csv_records", first_batch))
    with pytest.raises(TableNotFound):
        loader.read("t")

    loader.load_delimited(
        make_table_df(
            spark, "csv_records", first_batch + records("imports/t/c.csv", "y", "5")
        )
    )
    loaded_df = loader.read("t").drop("created_at")
    assert_same_rows(loaded_df, [(1, "1", "2"), (2, "3", "4"), (3, None, "5")])


def test_load_sheets_keeps_blank_rows_and_records_rejection_reasons(spark, tmp_path):
    workbooks = {
        "loaded": make_workbook({"other": [["x"]], "S": [[" B "], [], [7]]}),
        "unknown_column": make_workbook({"S": [["a", "c"], [1, 2]]}),
        "bad_header": make_workbook({"S": [["a"], [1, 2]]}),
        "no_sheet": make_workbook({"s": [["a"], [1]]}),
        "unreadable": b"made up for the test: no workbook",
    }
    uploads_df = make_table_df(
        spark,
        "stored_files",
        [upload(key, content) for key, content in workbooks.items()],
    )
    loader = TableLoader(spark, str(tmp_path))
    for _ in range(2):
        loader.load_sheets(uploads_df, "S", "sales", ["a", "b"])
    assert_same_rows(
        loader.read("sales").drop("created_at"), [(1, None, ""), (2, None, "7")]
    )
    assert dict(to_tuples(loader.files.read(), "object_key", "outcome")) == {
        key: key for key in workbooks
    }


def test_archive_members_load_independently(spark, tmp_path):
    # Synthetic inputs, including a member that is not UTF-8 and an invalid archive.
    members = {
        "good.CSV": b'A,b\r\n"x\r\ny",\n\nshort\nlone\rcr,last',
        "encoding.csv": b"a\n1\n\xff,skipped\n",
        "empty.csv": b"",
        "stray.csv": b'a\n5" pipe\nnext',
        "open.csv": b'a\n"never closed\nnext',
        "long.csv": b"a\n" + b"x" * 256,
        "notes.txt": b"a\n1\n",
    }
    uploads = [upload("a.zip", make_zip(*members.items())), upload("b.zip", b"PK")]
    loaded_table, rejected_table = (
        Table(spark, str(tmp_path / name)) for name in ("loaded", "refused")
    )
    loaded_df = load_archived_files(
        make_table_df(spark, "stored_files", uploads), loaded_table, rejected_table
    )

    assert_same_rows(
        loaded_df.select("record_no", "cell_values"),
        [
            (2, ["x\r\ny", ""]),
            (5, ["lone\rcr", "last"]),
            (2, ['5" pipe']),
            (3, ["next"]),
        ],
    )
    assert dict(to_tuples(rejected_table.read(), "member_name", "problem")) == {
        "encoding.csv": "bad_encoding",
        "empty.csv": "bad_header",
        "long.csv": "value_too_long",
        "open.csv": "unclosed_quote",
        None: "invalid",
    }


def test_load_folder_accepts_hidden_files_and_stray_quotes_but_rejects_unclosed_quotes(
    spark, tmp_path
):
    (tmp_path / "in/staff").mkdir(parents=True)
    lines = ["name", *['5" pipe' if n == 1 else "x" for n in range(1000)]]
    (tmp_path / "in/staff/_b.csv").write_text("\n".join(lines))
    (tmp_path / "in/staff/c.csv").write_text('name\nfine\n"open\nrest\n')
    loader = TableLoader(spark, str(tmp_path / "db"))
    assert loader.load_folder(str(tmp_path / "in")).count() == 1000
    assert dict(to_tuples(loader.files.read(), "object_key", "outcome")) == {
        "imports/staff/_b.csv": "loaded",
        "imports/staff/c.csv": "unclosed_quote",
    }


def test_spark_job_count_does_not_grow_with_table_count(spark, tmp_path):
    def count_load_jobs(num_tables):
        rows = [
            row
            for n in range(num_tables)
            for row in records(f"imports/t{n}/a.csv", "x", "1")
        ]
        spark.sparkContext.setJobGroup(f"load-{num_tables}", "")
        TableLoader(spark, f"{tmp_path}/{num_tables}").load_delimited(
            make_table_df(spark, "csv_records", rows)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"load-{num_tables}")
        )

    assert count_load_jobs(40) <= count_load_jobs(2) + 2


def test_every_page_request_has_an_outcome(spark, at_any_scale):
    source_df = spark.range(1, 1201).selectExpr(
        "'t' AS target_table",
        "id",
        "array('v') AS column_names",
        "array(string(id % 2)) AS cell_values",
    )
    requests_df = spark.sql(
        """VALUES (1, 't', 'V', 'DESC', 2, 0), (2, 't', 'v', 'ASC', 5, 1199),
            (3, 't', 'id', 'ASC', 5, 1200), (4, 't', 'w', 'ASC', 5, 0),
            (5, 'u', 'id', 'ASC', 5, 0), (6, 't', 'id', 'DESC', 1, 1100)
        AS r(call_id, table_name, order_by, order_dir, page_limit, page_offset)"""
    )
    assert_same_rows(
        serve_pages(requests_df, source_df).drop("table_name", "cell_values"),
        [
            (1, "served", 1, 1199, 1200, True),
            (1, "served", 2, 1197, 1200, True),
            (2, "served", 1200, 1199, 1200, False),
            (3, "empty_page", None, None, 1200, False),
            (4, "unknown_column", None, None, 1200, None),
            (5, "unknown_table", None, None, None, None),
            (6, "served", 1101, 100, 1200, True),
        ],
    )


@pytest.mark.parametrize(
    "request_, error",
    [
        (PageRequest("absent"), TableNotFound),
        (PageRequest("../t"), ValueError),
        (PageRequest("t", order_by="absent"), ValueError),
        (PageRequest("t", order_dir="sideways"), ValueError),
    ],
)
def test_invalid_page_requests_are_logged_and_rejected(
    spark, tmp_path, request_, error
):
    pq.write_table(spark.range(3).toArrow(), tmp_path / "t.parquet")
    log = OperationLog(spark, str(tmp_path / "log"))
    with pytest.raises(error):
        read_page(spark, str(tmp_path), request_, log)
    assert to_tuples(log.table.read(), "outcome") == [("error",)]


@pytest.mark.parametrize("descending", [False, True])
def test_pagination_is_contiguous_across_shallow_and_deep_offsets(spark, descending):
    source_df = spark.range(10_300).withColumn("tied", col("id") % 7)
    expected_ids = sorted(range(10_300), key=lambda n: (n % 7, n), reverse=descending)
    for offset in (9_000, 10_000, 11_000):
        page_df = page_by_offset(source_df, ["tied", "id"], descending, 5000, offset)
        assert (
            sorted(to_tuples(page_df.select("position", "row.id")))
            == list(enumerate(expected_ids, 1))[offset : offset + 1000]
        )


def test_cursor_pagination_resumes_after_last_key(spark):
    assert to_tuples(page_by_cursor(spark.range(9), "id", None, 2)) == [(0,), (1,)]
    assert to_tuples(page_by_cursor(spark.range(9), "id", 7, 2)) == [(8,)]


def test_stringify_converts_non_json_types_to_strings(spark):
    source_df = spark.sql(
        "SELECT 1 AS `Row No`, timestamp_micros(1500000) AS At, 1.50 AS n, X'41' AS b,"
        " DATE '2025-01-02' AS d"
    )
    result_df = source_df.select(
        stringify(struct("*"), source_df.schema).alias("row")
    ).select("row.*")
    assert to_tuples(result_df) == [
        (1, "1970-01-01 00:00:01", "1.50", "A", "2025-01-02")
    ]
