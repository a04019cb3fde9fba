"""Tests for the output files and rejections of the people file, workbook, archive and copy jobs.

All names are synthetic, and the corrupt files are intentional.
"""

import json
import zipfile

import pyarrow.parquet as pq
import pytest
from opslake.jobs import copying, sheets
from opslake.jobs.file_service import FileService
from opslake.operators.uploads import get_latest_uploads, get_requested_uploads
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table
from opslake.sources.contents import with_storage_location
from opslake.sources.folders import scan_folder
from opslake.sources.tables import read_table
from tests.support import (
    START,
    make_arrow_table,
    assert_same_rows,
    call,
    read_folder_files,
    make_table_df,
    make_object_event,
    get_physical_plan,
    records,
    to_tuples,
    upload,
    make_workbook,
    make_zip,
)

HEADER = ["Nome", "Cognome", "Eta"]


@pytest.fixture
def log(spark, tmp_path):
    return OperationLog(spark, str(tmp_path / "log"))


def make_zip_with_bad_checksum():
    return make_zip(
        ("a.txt", b"fine"), ("b.txt", b"intact"), compression=zipfile.ZIP_STORED
    ).replace(b"intact", b"broken")


def test_extracts_cell_types_and_text(spark, tmp_path):
    format_codes = ["0.0 &quot;days&quot;", "[Red]0", "hh:mm", "mmm", "[h]:mm"]
    number_formats = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode="{c}"/>'
        for n, c in enumerate(format_codes)
    )
    cell_formats = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, *range(164, 169)))
    styles = f"<numFmts>{number_formats}</numFmts><cellXfs>{cell_formats}</cellXfs>"
    shared_strings = (
        "<si><r><t> a&amp;</t></r><r><t>b_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    cases = {
        '<c t="s"><v>0</v></c>': ("text", " a&b\r"),
        '<c t="str"><f>A1</f><v>made</v></c>': ("text", "made"),
        '<c t="b"><v>0</v></c>': ("boolean", "False"),
        '<c t="e"><v>#N/A</v></c>': ("error", "#N/A"),
        "<c><f>1/4</f><v>2.50E-1</v></c>": ("number", "2.50E-1"),
        '<c s="1"><v>45716.9999999</v></c>': ("date", "2025-03-01 00:00:00"),
        '<c s="1"><v>59.5</v></c>': ("date", "1900-02-28 12:00:00"),
        '<c s="1"><v>61</v></c>': ("date", "1900-03-01 00:00:00"),
        '<c s="1"><v>1e300</v></c>': ("number", "1e300"),
        '<c s="2"><v>3</v></c>': ("number", "3"),
        '<c s="3"><v>4</v></c>': ("number", "4"),
        '<c s="4"><v>0.5</v></c>': ("number", "0.5"),
        '<c s="5"><v>45717</v></c>': ("date", "2025-03-01 00:00:00"),
        '<c s="6"><v>1.5</v></c>': ("number", "1.5"),
    }
    rows_xml = f'<row>{"".join(cases)}<c s="1"/></row><row r="7"><c r="AB7"><v>1</v></c></row><row/>'
    mac_workbook = make_workbook(
        {"m": '<row><c s="1"><v>0</v></c></row>'},
        styles,
        "",
        '<workbookPr date1904="1"/>',
    )
    uploads = [
        upload(
            "a.XLSX",
            make_workbook({"first": [], "R&D": rows_xml}, styles, shared_strings),
        ),
        upload("mac.xlsx", mac_workbook),
        upload("old.xls", b"\xd0\xcf\x11\xe0rest"),
        upload("plain.xlsx", make_zip(("a.txt", "no workbook"))),
        upload("gone.xlsx", None),
    ]
    quarantine = Table(spark, str(tmp_path))
    cells_df = sheets.extract_cells(
        make_table_df(spark, "stored_files", uploads), quarantine
    )

    expected = [
        (2, 1, column, "R&D", *cell) for column, cell in enumerate(cases.values(), 1)
    ]
    expected += [
        (2, 7, 28, "R&D", "number", "1"),
        (1, 1, 1, "m", "date", "1904-01-01 00:00:00"),
    ]
    assert_same_rows(cells_df.drop("file_id"), expected)
    assert dict(to_tuples(quarantine.read(), "object_key", "problem")) == {
        "old.xls": "old_binary",
        "plain.xlsx": "unreadable",
        "gone.xlsx": "no_content",
    }


def test_latest_conversion_determines_output_file(spark, tmp_path, log):
    workbook = make_workbook(
        {"one": [[], [None, 'a,"b"']], "0": [["é", 1]], "void": []}
    )
    cases = {
        0: ("converted", ',\r\n,"a,""b"""\r\n'),
        -1: ("converted", ""),
        3: ("unknown_sheet", None),
        -4: ("unknown_sheet", None),
        None: ("unknown_sheet", None),
        1.0: ("unknown_sheet", None),
        "ONE": ("unknown_sheet", None),
        "0": ("converted", "é,1\r\n"),
    }
    calls = [
        call(
            "excel_to_csv",
            json.dumps({"excel_key": "v1.2/b.XLS", "sheet_name": sheet}),
            second,
        )
        for second, sheet in enumerate(cases)
    ]
    uploads = [
        upload("v1.2/b.XLS", workbook, seconds=9),
        upload("v1.2/b.XLS", b"older", seconds=1),
    ]
    result_df = sheets.convert_sheets(
        make_table_df(spark, "function_calls", calls * 2),
        make_table_df(spark, "stored_files", uploads),
        str(tmp_path / "out"),
        log,
    )
    assert to_tuples(result_df.orderBy("call_id"), "outcome", "csv_text") == list(
        cases.values()
    )
    assert read_folder_files(tmp_path / "out") == {"v1.2/b.csv": "é,1\r\n".encode()}
    assert (
        sorted(to_tuples(log.table.read(), "outcome"))
        == [("error",)] * 5 + [("success",)] * 3
    )


def test_hidden_archive_members_are_searchable_and_override_uploads(spark, tmp_path):
    uploads = [
        upload("a.zip", make_zip((".Report", "12345"), ("_report/x", "1"))),
        upload("extracted/a/.Report", b"loses", seconds=9, size_bytes=99),
        upload("report.txt", b"old"),
        upload("report.txt", None, seconds=1),
    ]
    service = FileService(spark, str(tmp_path))
    service.upload(make_table_df(spark, "stored_files", uploads))
    service.scan(START.date())

    matches_df = service.search("REPORT").drop("bytes_scanned")
    assert_same_rows(
        matches_df, [("extracted/a/.Report", 5, 3), ("extracted/a/_report/x", 1, 3)]
    )
    assert read_folder_files(service.store)["extracted/a/.Report"] == b"12345"
    expected_operations = {"upload", "extract_zip", "s3_scan", "search_files"}
    assert {
        operation for (operation,) in to_tuples(service.log.table.read(), "operation")
    } == expected_operations


def test_copies_match_source_and_failures_are_logged(spark, tmp_path, log):
    contents = {"d/bytes": bytes(range(256)), "empty": b"", "unreadable": None}
    files = [
        upload(key, content, "source", seconds=5) for key, content in contents.items()
    ]
    files += [upload("d/bytes", b"older", "source"), upload("elsewhere", b"x", "files")]
    events = [
        make_object_event("source", key)
        for key in [*contents, "d/bytes", "elsewhere", ""]
    ]
    result_df = copying.copy_created_objects(
        make_table_df(spark, "storage_events", events * 2),
        make_table_df(spark, "stored_files", files),
        str(tmp_path / "out"),
        log,
    )
    assert read_folder_files(tmp_path / "out") == {
        "d/bytes": bytes(range(256)),
        "empty": b"",
    }
    assert_same_rows(
        result_df.select("error"), [(None,)] * 3 + [("unreadable",), ("not_found",)]
    )
    assert (
        sorted(to_tuples(log.table.read(), "outcome"))
        == [("error",)] * 2 + [("success",)] * 3
    )


def test_site_sync_writes_only_changed_files(spark, tmp_path):
    def get_mtimes():
        return {
            path.name: path.stat().st_mtime_ns
            for path in (tmp_path / "files").iterdir()
        }

    versions = [b"a", None, b"a", b"b", b"a", b"a"]
    uploads = [
        upload("page", content, "site", second)
        for second, content in enumerate(versions)
    ]
    uploads.append(upload("style", b"s", "site", content_type="text/css"))
    site = copying.StaticSite(spark, str(tmp_path))
    actions_df = site.sync(make_table_df(spark, "stored_files", uploads)).orderBy(
        "file_id"
    )
    expected = [
        "create",
        "unreadable",
        "unchanged",
        "replace",
        "replace",
        "unchanged",
        "create",
    ]
    assert to_tuples(actions_df, "action", "published") == [
        (action, i in (4, 6)) for i, action in enumerate(expected)
    ]

    mtimes_before = get_mtimes()
    site.sync(
        make_table_df(
            spark, "stored_files", [*uploads, upload("page", b"c", "site", 9)]
        )
    )
    assert get_mtimes()["style"] == mtimes_before["style"]
    assert read_folder_files(site.files) == {"page": b"c", "style": b"s"}
    assert dict(to_tuples(site.manifest.read(), "object_key", "content_type")) == {
        "page": None,
        "style": "text/css",
    }


def test_upload_selection_does_not_shuffle_content(spark, tmp_path, as_if_large):
    rows = [
        upload(f"k{n % 40}", f"bytes {n}".encode(), seconds=n % 97) for n in range(150)
    ]
    table_path = tmp_path / "a b%/stored_files.parquet"
    table_path.parent.mkdir()
    pq.write_table(
        make_arrow_table("stored_files", rows), table_path, row_group_size=11
    )
    uploads_df = with_storage_location(
        read_table(spark, str(table_path.parent), "stored_files")
    )
    rows.sort(key=lambda row: (row["uploaded_at"], row["file_id"]))
    for selected_df in (
        get_latest_uploads(uploads_df),
        get_requested_uploads(uploads_df, uploads_df),
    ):
        expected = {row["object_key"]: row["content"] for row in rows}
        assert "content#" not in get_physical_plan(selected_df).split("Exchange", 1)[1]
        assert dict(to_tuples(selected_df, "object_key", "content")) == expected
