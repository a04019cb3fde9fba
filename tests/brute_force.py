"""Naive Python reference implementations of the queries that cannot be expressed in SQL.

Each query takes ``read_table``, which returns the rows of a table as dicts, and yields the
expected rows. None of them shares code with the library.
"""

import csv
import hashlib
import io
import json
import posixpath
import re
import zipfile
import zlib
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.dom import minidom

from tests import plain_rules

SIZE_LIMIT = 104_857_600
SALES_COLUMNS = ["sku", "sold_on", "quantity", "unit_price", "paid", "note"]


def people_workbook_etl(read_table):
    for key, file in _get_latest_files(read_table, "etl").items():
        if key.startswith("INPUT/excel") and key.endswith(".xlsx"):
            output_key = f"OUTPUT/esiti/{key.split('/')[-1][:-5]}.csv"
            for row_no, person in _process_people_workbook(file["content"])[2]:
                yield file["file_id"], row_no, output_key, *person


def archive_directory_scan(read_table):
    for file in read_table("stored_files"):
        is_archive = file["object_key"].lower().endswith((".zip", ".xlsx"))
        if not is_archive or file["size_bytes"] > SIZE_LIMIT:
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["content"] or b""))
        except zipfile.BadZipFile:
            continue
        for entry_no, entry in enumerate(archive.infolist(), 1):
            name = entry.orig_filename
            outcome = ("listed", None)
            if name.endswith(".txt") or name.startswith("xl/worksheets/"):
                try:
                    outcome = "read", hashlib.md5(archive.read(entry)).hexdigest()
                except (zipfile.BadZipFile, zlib.error):
                    outcome = "damaged", None
            metadata = (
                entry.compress_type,
                entry.compress_size,
                entry.file_size,
                entry.CRC,
            )
            yield file["file_id"], entry_no, name, *metadata, *outcome


def people_workbook_arrival_stream(read_table):
    for file in read_table("stored_files"):
        key = file["object_key"]
        if file["bucket"] == "etl" and key.startswith("INPUT/excel"):
            is_workbook = key.endswith(".xlsx")
            outcome, row_count, valid_rows = (
                _process_people_workbook(file["content"])
                if is_workbook
                else ("not_matched", 0, [])
            )
            is_parsed = outcome not in ("not_matched", "unreadable")
            yield file["file_id"], key, outcome, is_parsed, row_count, len(valid_rows)


def workbook_cells(read_table):
    for file in read_table("stored_files"):
        if file["object_key"].lower().endswith((".xlsx", ".xls")):
            for sheet_no, (name, cells) in enumerate(
                (_read_sheets(file["content"]) or {}).items(), 1
            ):
                for address, typed_value in cells.items():
                    yield file["file_id"], sheet_no, *address, name, *typed_value


def workbook_sheet_to_csv(read_table):
    files = _get_latest_files(read_table, "files")
    for call_id, request in _parse_requests(read_table, "excel_to_csv").items():
        key, requested_sheet = (request or {}).get("excel_key"), (request or {}).get(
            "sheet_name", 0
        )
        if not isinstance(key, str) or not key:
            yield call_id, "bad_request", None, None, None
        elif not key.lower().endswith((".xlsx", ".xls")):
            yield call_id, "bad_extension", None, None, None
        elif key not in files:
            yield call_id, "not_found", None, None, None
        elif (sheets := _read_sheets(files[key]["content"])) is None:
            yield call_id, "unreadable", None, None, None
        else:
            if type(requested_sheet) is int and -len(sheets) <= requested_sheet < len(
                sheets
            ):
                requested_sheet = list(sheets)[requested_sheet]
            if isinstance(requested_sheet, str) and requested_sheet in sheets:
                lines = (
                    ",".join(map(_quote_csv_field, row)) + "\r\n"
                    for row in _cells_to_grid(sheets[requested_sheet])
                )
                yield call_id, "converted", None, key.rsplit(".", 1)[
                    0
                ] + ".csv", "".join(lines)
            else:
                yield call_id, "unknown_sheet", list(sheets), None, None


def workbook_table_load(read_table):
    next_id = 0
    for key, file in sorted(_get_latest_files(read_table, "files").items()):
        sheets = (
            _read_sheets(file["content"]) if key.lower().endswith(".xlsx") else None
        )
        header, *rows = _cells_to_grid((sheets or {}).get("Vendite", {})) or [[""]]
        columns = [name.strip(" ").lower() for name in header]
        within_length_limit = all(len(value) <= 255 for row in rows for value in row)
        if within_length_limit and len(set(columns) & set(SALES_COLUMNS)) == len(
            columns
        ):
            for row_no, row in enumerate(rows, 2):
                next_id += 1
                yield next_id, key, row_no, *map(
                    dict(zip(columns, row)).get, SALES_COLUMNS
                )


def archive_extract(read_table):
    for key, file in _get_latest_files(read_table, "files").items():
        for entry_no, name, content in (
            _read_archive_members(key, file["content"], file["size_bytes"]) or ()
        ):
            if output_key := _build_output_key(key, name):
                metadata = output_key, len(content), hashlib.md5(content).hexdigest()
                yield file["file_id"], entry_no, name, "extracted", *metadata
            else:
                yield file["file_id"], entry_no, name, "skipped", None, None, None


def archive_auto_extract_stream(read_table):
    files = _get_latest_files(read_table, "files")
    for event_id, event in {
        event["event_id"]: event for event in read_table("storage_events")
    }.items():
        detail = event["detail"] or {}
        bucket = (detail.get("bucket") or {}).get("name")
        key = (detail.get("object") or {}).get("key")
        event_attrs = event["event_source"], event["event_type"], bucket
        if not key or event_attrs != ("aws.s3", "Object Created", "files"):
            continue
        members = None
        if not key.lower().endswith(".zip"):
            outcome = "not_archive"
        elif key not in files:
            outcome = "not_found"
        elif files[key]["size_bytes"] > SIZE_LIMIT:
            outcome = "too_large"
        else:
            members = _read_archive_members(key, files[key]["content"], 0)
            outcome = "invalid" if members is None else "extracted"
        targets = [(name, _build_output_key(key, name)) for _, name, _ in members or ()]
        extracted = [output_key for _, output_key in targets if output_key]
        skipped = [name for name, output_key in targets if not output_key]
        yield event_id, key, outcome, extracted, skipped, len(extracted)


def archive_member_rewrite(read_table):
    for file in read_table("stored_files"):
        if file["bucket"] == "files":
            members = (
                _read_archive_members(
                    file["object_key"], file["content"], file["size_bytes"]
                )
                or ()
            )
            safe_names = [
                posixpath.normpath(m[1]).replace("..", "").lstrip("/") for m in members
            ]
            safe_names = [None if name in ("", ".") else name for name in safe_names]
            for i, (entry_no, name, _) in enumerate(members):
                overwritten = (
                    safe_names[i] is not None and safe_names[i] in safe_names[i + 1 :]
                )
                yield file["file_id"], entry_no, name, safe_names[i], safe_names[
                    i
                ] != name, overwritten


def nested_archive_expand(read_table):
    def walk(members, parent_path):
        for entry_no, name, content in members or ():
            if _build_output_key("a.zip", name):
                path = [*parent_path, str(entry_no)]
                nested_members = (
                    _read_archive_members(name, content, len(content))
                    if len(path) < 16
                    else None
                )
                yield "/".join(path), len(path), name, len(
                    content
                ), nested_members is not None
                yield from walk(nested_members, path)

    for file in read_table("stored_files"):
        if file["bucket"] == "files":
            for row in walk(
                _read_archive_members(
                    file["object_key"], file["content"], file["size_bytes"]
                ),
                [],
            ):
                yield file["file_id"], *row


def archive_csv_load(read_table):
    for key, file in _get_latest_files(read_table, "files").items():
        for entry_no, name, content in (
            _read_archive_members(key, file["content"], file["size_bytes"]) or ()
        ):
            text = content.decode(errors="ignore")
            if (
                not name.lower().endswith(".csv")
                or not text
                or text.encode() != content
            ):
                continue
            header, *rows = csv.reader(io.StringIO(text, newline=""))
            columns = [column.strip(" ").lower() for column in header]
            valid_rows = [
                (row_no, row)
                for row_no, row in enumerate(rows, 2)
                if row and len(row) == len(columns)
            ]
            valid_columns = {
                c for c in columns if re.fullmatch("[a-z_][a-z0-9_]{0,63}", c)
            }
            within_length_limit = all(
                len(value) <= 255 for _, row in valid_rows for value in row
            )
            if within_length_limit and len(valid_columns - {"id", "created_at"}) == len(
                columns
            ):
                for record_no, row in valid_rows:
                    yield file["file_id"], entry_no, record_no, name, columns, row


def upload_extract_scan_search(read_table):
    files = [
        file
        for file in _get_latest_files(read_table, "files").values()
        if file["content"] is not None
    ]
    object_sizes = {file["object_key"]: len(file["content"]) for file in files}
    for file in sorted(files, key=_upload_order):
        for _, name, content in (
            _read_archive_members(file["object_key"], file["content"], 0) or ()
        ):
            if output_key := _build_output_key(file["object_key"], name):
                object_sizes[output_key] = len(content)
    for key, size in object_sizes.items():
        if "report" in key.lower():
            yield key, size, len(object_sizes), sum(object_sizes.values())


def blob_metadata_upsert_stream(read_table):
    for key, file in _get_latest_files(read_table, "uploads").items():
        size = file["size_bytes"]
        content = file["content"]
        text = (
            "<non leggibile>" if content is None else content.decode(errors="replace")
        )
        preview = text if 1 <= size <= 512 else None
        yield key, file["file_id"], key.split("/")[
            -1
        ], size, "uploads", "BlobCreated", preview


def triangle_requests(read_table):
    for call_id, request in _parse_requests(read_table, "calculate").items():
        raw_legs = [(request or {}).get(name) for name in ("cateto_a", "cateto_b")]
        a, b = map(_parse_decimal, raw_legs)
        if request is None:
            outcome = "bad_json"
        elif None in raw_legs:
            outcome = "missing"
        elif a is None or b is None:
            outcome = "not_number"
        else:
            outcome = "ok" if min(a, b) > 0 else "not_positive"
        if outcome != "ok":
            yield call_id, outcome, *[None] * 6
            continue
        c = (a * a + b * b).sqrt()
        unrounded = [
            (c, "0.01"),
            (c, "0.000001"),
            (a + b + c, "0.01"),
            (a * b / 2, "0.01"),
        ]
        measures = [
            value.quantize(Decimal(precision), ROUND_HALF_UP)
            for value, precision in unrounded
        ]
        yield call_id, outcome, *map(float, (a, b, *measures))


def workflow_run_history(read_table):
    uploads = sorted(
        (f for f in read_table("stored_files") if f["bucket"] == "etl"),
        key=_upload_order,
    )
    runs = []
    for event in _get_distinct_events(read_table, "Object Created", "API Call"):
        detail = event["detail"] or {}
        request_params = detail.get("request_parameters") or {}
        bucket, key = (
            _get_bucket_and_key(event)
            if detail.get("object")
            else map(request_params.get, ("bucket_name", "key"))
        )
        if (
            bucket == "etl"
            and (key or "").startswith("INPUT/excel")
            and key.endswith(".xlsx")
        ):
            name, started_at = key.split("/")[-1], event["received_at"]
            versions = [f for f in uploads if f["object_key"] == f"INPUT/excel/{name}"]
            file = next(
                (f for f in reversed(versions) if f["uploaded_at"] <= started_at), {}
            )
            outcome, _, valid_rows = (
                _process_people_workbook(file["content"])
                if file
                else ("not_found", 0, [])
            )
            result = "SUCCEEDED", f"OUTPUT/esiti/{name[:-5]}.csv", len(valid_rows)
            result = result if outcome == "processed" else ("FAILED", None, None)
            runs.append(
                (
                    event["event_id"],
                    started_at,
                    name,
                    file.get("file_id"),
                    outcome,
                    *result,
                )
            )
    latest_run_by_output = {
        run[6]: run[0]
        for run in sorted(runs, key=lambda run: (run[1], run[0]))
        if run[6]
    }
    return [(*run, run[0] in latest_run_by_output.values()) for run in runs]


def event_file_validation_stream(read_table):
    files = _get_latest_files(read_table, "source")
    for event in _get_distinct_events(read_table, "Object Created"):
        bucket, key = _get_bucket_and_key(event)
        content = files.get(key, {}).get("content")
        text = (content or b"").decode(errors="ignore")
        if content is None:
            result = "error", 500, None, None, "the file is missing or unreadable"
        elif text.encode() != content:
            result = "error", 500, None, None, "not UTF-8"
        else:
            result = (
                "success",
                200,
                len(text),
                len(io.BytesIO(content).readlines()),
                None,
            )
        if bucket == "source":
            yield event["event_id"], key, *result


def document_collection_find(read_table):
    documents = read_table("documents")
    first_page_ids = sorted(document["doc_id"] for document in documents)[:20]
    for document in documents:
        note = {
            "_id": str(document["doc_id"]),
            "tipo": "annotazione",
            "testo": document["text"],
            "creato_il": "2025-04-01T00:00:00+00:00",
            "fonte": document["source"],
        }
        yield document["doc_id"], json.dumps(note, ensure_ascii=False), document[
            "doc_id"
        ] in first_page_ids


def document_typed_export(read_table):
    for payload in {
        call["call_id"]: call["payload"] for call in read_table("function_calls")
    }.values():
        if (document := plain_rules.parse_object(payload)) is not None:
            yield plain_rules.to_export_line(document), plain_rules.shortest_json(
                document
            )


def _get_distinct_events(read_table, *event_types):
    events = {
        event["event_id"]: event for event in read_table("storage_events")
    }.values()
    return [
        e
        for e in events
        if e["event_source"] == "aws.s3" and e["event_type"] in event_types
    ]


def _get_bucket_and_key(event):
    detail = event["detail"] or {}
    return (detail.get("bucket") or {}).get("name"), (detail.get("object") or {}).get(
        "key"
    )


def _parse_decimal(value):
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def _parse_requests(read_table, function_name):
    def parse(payload):
        try:
            value = json.loads(payload or "")
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    calls = (
        call
        for call in read_table("function_calls")
        if call["function_name"] == function_name
    )
    return {call["call_id"]: parse(call["payload"]) for call in calls}


def _upload_order(file):
    return file["uploaded_at"], file["file_id"]


def _get_latest_files(read_table, bucket):
    files = sorted(read_table("stored_files"), key=_upload_order)
    return {file["object_key"]: file for file in files if file["bucket"] == bucket}


def _read_archive_members(name, content, size):
    if not name.lower().endswith(".zip") or size > SIZE_LIMIT:
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (n, e.filename, archive.read(e))
            for n, e in enumerate(archive.infolist(), 1)
        ]
    except (zipfile.BadZipFile, zipfile.zlib.error, EOFError):
        return None
    return [entry for entry in entries if not entry[1].endswith("/")]


def _build_output_key(archive_key, name):
    segments = [segment for segment in name.split("/") if segment not in ("", ".")]
    if not segments or ".." in segments:
        return None
    return "/".join(["extracted", archive_key.split("/")[-1][:-4], *segments])


def _read_sheets(content):
    """Return ``{sheet name: {(row, column): (type, text)}}`` in tab order, or None if unreadable."""

    def find_elements(part, tag):
        part_exists = f"xl/{part}" in package.namelist()
        return (
            minidom.parse(package.open(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            t.data for e in node.getElementsByTagName(tag) for t in e.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr", "str"):
            return "text", (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else raw_value or get_text(cell, "t")
            )
        if cell_type in ("b", "e"):
            return (
                ("boolean", str(raw_value == "1"))
                if cell_type == "b"
                else ("error", raw_value)
            )
        if (
            cell.getAttribute("s")
            and format_ids[int(cell.getAttribute("s"))] in date_format_ids
        ):
            seconds = int(float(raw_value) * 86400 + 0.5)
            return "date", str(datetime(1899, 12, 30) + timedelta(seconds=seconds))
        return "number", raw_value

    def parse_address(cell):
        letters, digits = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        return int(digits), sum(
            (ord(c) - 64) * 26**p for p, c in enumerate(reversed(letters))
        )

    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = [
        xf
        for group in find_elements("styles.xml", "cellXfs")
        for xf in group.childNodes
    ]
    format_ids = [xf.getAttribute("numFmtId") for xf in styles]
    custom_date_formats = [
        f
        for f in find_elements("styles.xml", "numFmt")
        if "yy" in f.getAttribute("formatCode")
    ]
    date_format_ids = {
        "14",
        "22",
        *(f.getAttribute("numFmtId") for f in custom_date_formats),
    }
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            parse_address(cell): parse_cell(cell)
            for cell in find_elements(parts[sheet.getAttribute("r:id")], "c")
        }
        for sheet in find_elements("workbook.xml", "sheet")
    } or None


def _cells_to_grid(cells):
    height, width = (
        max((address[axis] for address in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((row, column), ("", ""))[1] for column in range(1, width + 1)]
        for row in range(1, height + 1)
    ]


def _quote_csv_field(field):
    return '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field


def _process_people_workbook(content):
    sheets = _read_sheets(content)
    if sheets is None:
        return "unreadable", 0, []
    rows = _cells_to_grid(next(iter(sheets.values())))
    if not rows:
        return "no_rows", 0, []
    columns = [name.lower().replace(" ", "_") for name in rows[0]]
    if len(set(columns)) < len(columns) or not {"nome", "cognome", "eta"} <= set(
        columns
    ):
        return "bad_header", len(rows), []
    valid_rows = []
    for row_no, row in enumerate(rows[1:], 2):
        first_name, last_name, age = (
            row[columns.index(name)] for name in ("nome", "cognome", "eta")
        )
        is_decimal = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", age.strip(" "))
        if first_name and last_name and is_decimal and 19 <= int(Decimal(age)) <= 41:
            valid_rows.append((row_no, (first_name, last_name, age)))
    return "processed", len(rows), valid_rows
