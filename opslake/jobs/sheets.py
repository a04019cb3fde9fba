"""Converts workbook sheets to CSV files and extracts their cells into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    pmod,
    size,
    when,
)

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.conditions import first_matching_case
from opslake.functions.delimited import join_record, joined_lines
from opslake.functions.paths import has_extension, replace_extension
from opslake.operators.calls import parse_sheet_requests
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.keys import latest_by_key
from opslake.operators.uploads import get_requested_uploads
from opslake.sinks.files import write_files
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table
from opslake.sources.workbooks import read_workbooks

_SHEET_KEY = ["object_key", "sheet_no"]


def convert_sheets(
    calls: DataFrame, uploads: DataFrame, destination: str, log: OperationLog
) -> DataFrame:
    """Convert the requested sheets to CSV, and return each call's ``outcome`` and output.

    Each workbook is parsed once and each sheet rendered once, however many calls request them. If
    several calls target the same ``csv_key``, the latest call determines the file's content.
    """
    requests = parse_sheet_requests(calls)
    requested_uploads = get_requested_uploads(
        uploads, requests.filter(col("refusal").isNull())
    )
    workbooks = read_workbooks(requested_uploads.select("object_key", "content"))
    results = checkpoint(_resolve_sheets(requests, workbooks.books))
    converted = results.filter(col("outcome") == "converted")

    line = concat(join_record(col("fields"), ","), lit("\r\n"))
    records = workbooks.records().join(
        converted.select(*_SHEET_KEY).distinct(), _SHEET_KEY
    )
    csv_lookup = Lookup(
        records.groupBy(*_SHEET_KEY).agg(joined_lines("record_no", line).alias("text"))
    )
    csv_text = when(col("csv_key").isNotNull(), coalesce("text", lit("")))

    latest_calls = latest_by_key(converted, ["csv_key"], ["called_at", "call_id"])
    files = csv_lookup.onto(latest_calls, _SHEET_KEY, "left").select(
        col("csv_key").alias("key"), csv_text.cast("binary").alias("content")
    )
    error = nullif("outcome", lit("converted")).alias("error")
    log_entries = results.select(
        "call_id", col("object_key").alias("excel_key"), "csv_key", error
    )
    run_concurrently(
        calls.sparkSession,
        lambda: write_files(files, destination),
        lambda: log.record("excel_to_csv", log_entries),
    )
    return csv_lookup.onto(results, _SHEET_KEY, "left").select(
        "call_id", "outcome", "sheet_names", "csv_key", csv_text.alias("csv_text")
    )


def extract_cells(uploads: DataFrame, quarantine: Table) -> DataFrame:
    """Return the typed cells of every sheet, and record unreadable workbooks in ``quarantine``."""
    excel_uploads = uploads.filter(has_extension("object_key", "xlsx", "xls"))
    workbooks = read_workbooks(excel_uploads.select("file_id", "object_key", "content"))
    quarantine.replace(
        workbooks.books.select("file_id", "object_key", "problem").dropna()
    )
    return workbooks.cells().select(
        "file_id",
        "sheet_no",
        "row_no",
        "column_no",
        "sheet_name",
        "cell_type",
        "cell_text",
    )


def _resolve_sheets(requests: DataFrame, workbooks: DataFrame) -> DataFrame:
    index = col("tab_index")
    num_sheets = size("sheet_names")
    sheet_no = coalesce(
        nullif(array_position("sheet_names", col("tab_name")).cast("int"), lit(0)),
        when(
            (index >= -num_sheets) & (index < num_sheets), pmod(index, num_sheets) + 1
        ),
    )
    sheet_outcome = first_matching_case(
        {
            "not_found": col("last_row").isNull(),
            "unreadable": col("problem").isNotNull(),
            "unknown_sheet": col("sheet_no").isNull(),
        },
        otherwise="converted",
    )
    outcome = col("outcome")
    return (
        join_lookup(requests, workbooks, ["object_key"], "left")
        .withColumn("sheet_no", sheet_no)
        .withColumn("outcome", coalesce("refusal", sheet_outcome))
        .select(
            "call_id",
            "called_at",
            *_SHEET_KEY,
            outcome,
            when(outcome == "unknown_sheet", col("sheet_names")).alias("sheet_names"),
            when(outcome == "converted", replace_extension("object_key", "csv")).alias(
                "csv_key"
            ),
        )
    )
