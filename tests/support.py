"""Helpers for building small test inputs and comparing results."""

import io
import itertools
import math
import warnings
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake.plans import get_query_sql
from opslake.sources.tables import SCHEMAS
from tests import brute_force

START = datetime(2025, 3, 9, 5, 0, tzinfo=timezone.utc)

_SHEET_XMLNS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_XMLNS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ids = itertools.count(1)


def at(seconds=0.0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using a standard table's schema; missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_table_df(spark, table_name, rows):
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def append_table_file(data_dir, table_name, rows):
    """Append rows to a standard table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{next(_ids):06d}.parquet")


def upload(key, content, bucket="files", seconds=0, **overrides):
    """Build a ``stored_files`` row."""
    row = {
        "file_id": next(_ids),
        "bucket": bucket,
        "object_key": key,
        "uploaded_at": at(seconds),
    }
    return {**row, "size_bytes": len(content or b""), "content": content, **overrides}


def call(function_name, payload, seconds=0):
    """Build a ``function_calls`` row."""
    row = {"call_id": next(_ids), "function_name": function_name}
    return {**row, "called_at": at(seconds), "payload": payload}


def make_object_event(bucket, key, seconds=0, event_type="Object Created", **overrides):
    """Build a ``storage_events`` row for an S3 object event."""
    return {
        "event_id": f"e{next(_ids):06d}",
        "event_source": "aws.s3",
        "event_type": event_type,
        "event_time": at(seconds),
        "received_at": at(seconds + 1),
        "failed_attempts": 0,
        "detail": {"bucket": {"name": bucket}, "object": {"key": key, "size": 1}},
        **overrides,
    }


def records(key, *texts):
    """Build the ``csv_records`` rows for one file."""
    return [
        {"object_key": key, "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(texts, 1)
    ]


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from ``(name, content)`` pairs; duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(sheets, styles="", strings="", properties=""):
    """Build an XLSX file. Each sheet is raw row XML or a list of rows of text, numbers and None."""

    def render_cell(value, address):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no, values):
        cells = (
            render_cell(value, f"{chr(65 + i)}{row_no}")
            for i, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_part(root, body):
        return f'<{root} xmlns="{_SHEET_XMLNS}" xmlns:r="{_RELATIONSHIPS_XMLNS}">{body}</{root}>'

    parts = {
        "styles": render_part("styleSheet", styles),
        "sharedStrings": render_part("sst", strings),
    }
    sheets_xml = ""
    # Number sheet files in reverse tab order, since readers must not rely on file numbering.
    for sheet_no, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(itertools.starmap(render_row, enumerate(rows, 1)))
        )
        parts[f"worksheets/sheet{sheet_no}"] = render_part(
            "worksheet", f"<sheetData>{xml}</sheetData>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} r:id="worksheets/sheet{sheet_no}"/>'
        )
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Target="{name}.xml"'
        f' Type="{_RELATIONSHIPS_XMLNS}/{"worksheet" if "/" in name else name}"/>'
        for name in parts
    )
    return make_zip(
        (
            "xl/workbook.xml",
            render_part("workbook", f"{properties}<sheets>{sheets_xml}</sheets>"),
        ),
        (
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        ),
        *((f"xl/{name}.xml", xml) for name, xml in parts.items()),
    )


def read_folder_files(folder):
    """Recursively read all files in a folder and return their bytes keyed by relative path."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def to_tuples(result, *columns):
    """Convert a DataFrame or Arrow table to tuples, normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (table.select(columns) if columns else table).to_pylist()
    return [tuple(map(_normalize_value, row.values())) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def compute_expected_rows(query_name, data_dir):
    """Compute a query's expected rows over ``data_dir`` with its reference SQL or by brute force."""
    if not get_query_sql(query_name):
        read_table = cache(
            lambda table: pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
        )
        return list(getattr(brute_force, query_name)(read_table))
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(get_query_sql(query_name)).to_arrow_table()


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df):
    """Execute a DataFrame and count the files scanned after partition pruning."""
    return _sum_scan_metric(df, "numFiles")


def count_rows_scanned(df):
    """Execute a DataFrame and count the rows output by its file scans."""
    return _sum_scan_metric(df, "numOutputRows")


def _sum_scan_metric(df, metric_name):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    leaves = plan.collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return sum(
        metrics.apply(metric_name).value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc) if is_tz_aware else value


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or repr(
            got
        ) == repr(wanted)
    return got == wanted
