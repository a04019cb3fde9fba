"""Queries that load, paginate and list relational tables and document collections."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from opslake.execution import run_concurrently
from opslake.functions.paths import has_extension
from opslake.functions.variants import canonical_json
from opslake.jobs.exports import export_documents, import_documents
from opslake.jobs.loading import TableLoader, load_archived_files, dry_run_imports
from opslake.jobs.pages import PageRequest, read_page
from opslake.operators.calls import parse_call_documents, validate_page_requests
from opslake.operators.paging import serve_pages
from opslake.operators.shaping import count_field_types
from opslake.operators.uploads import filter_by_bucket, get_latest_uploads
from opslake.plans.common import NOW, create_temp_log, create_temp_table, stored_files
from opslake.sinks.catalog import Database, count_collection_rows
from opslake.sources.tables import read_table
from opslake.storage import make_unique_path

SALES_SHEET = "Vendite"
SALES_COLUMNS = ["sku", "sold_on", "quantity", "unit_price", "paid", "note"]


def csv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all import files into their tables and return the rows with sequential IDs."""
    loader = TableLoader(spark, make_unique_path(spark, "imports"))
    return loader.load_delimited(read_table(spark, data_dir, "csv_records"))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each import file is accepted, with inserted and skipped record counts."""
    return dry_run_imports(
        read_table(spark, data_dir, "csv_records"), create_temp_log(spark)
    )


def archive_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the CSV files in the latest version of each archive."""
    tables = create_temp_table(spark, "archived-records"), create_temp_table(
        spark, "refused-members"
    )
    return load_archived_files(_get_latest_files(spark, data_dir, "zip"), *tables)


def workbook_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales sheet of each current workbook into one table with sequential IDs."""
    loader = TableLoader(spark, make_unique_path(spark, "sales"))
    workbooks = _get_latest_files(spark, data_dir, "xlsx")
    rows = loader.load_sheets(workbooks, SALES_SHEET, "sales", SALES_COLUMNS)
    values = [
        get("cell_values", index).alias(name)
        for index, name in enumerate(SALES_COLUMNS)
    ]
    return rows.select(
        "id", "object_key", col("record_no").cast("int").alias("row_no"), *values
    )


def table_page_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two pages of orders: the first page by key, and a high-offset page by price."""
    log = create_temp_log(spark)

    def read_orders_page(request_name: str, **options: str | int) -> DataFrame:
        rows = read_page(
            spark, data_dir, PageRequest("orders", key="o_orderkey", **options), log
        )
        order_columns = ["o_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate"]
        return rows.select(
            lit(request_name).alias("request_name"),
            "position",
            *(f"row.{column}" for column in order_columns),
            "page_rows",
            "total_rows",
            "has_more",
        )

    first_page, deep_page = run_concurrently(
        spark,
        partial(read_orders_page, "default", order_by="o_orderkey"),
        partial(
            read_orders_page,
            "deep",
            order_by="o_totalprice",
            order_dir="ASC",
            limit=5000,
            offset=1200,
        ),
    )
    return first_page.union(deep_page)


def loaded_table_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's page from the loaded tables, or the reason there is none."""
    requests = validate_page_requests(read_table(spark, data_dir, "function_calls"))
    accepted_requests = requests.filter(col("outcome") == "accepted")
    return serve_pages(accepted_requests, csv_table_load(spark, data_dir))


def document_collection_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the documents as notes with generated IDs and read them back."""
    notes = _read_notes(spark, data_dir)
    database = _create_database(spark, "notes")
    database.insert("notes", notes, id_column="note_id")
    return database.read("notes").select("doc_id", "note_id", *notes.columns[1:])


def document_collection_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored note as JSON, flagging those in the 20-document preview."""
    notes = _read_notes(spark, data_dir)
    database = _create_database(spark, "notes")
    note_id = col("doc_id").cast("string").alias("_id")
    database.append("notes", notes.select(note_id, *notes.columns[1:]))
    return database.find("notes").selectExpr(
        "cast(_id AS bigint) AS doc_id", "document AS note_json", "in_preview"
    )


def document_collection_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all payloads in one collection and profile their fields and types per function."""
    database = _create_database(spark, "calls")
    database.insert(
        "calls", parse_call_documents(read_table(spark, data_dir, "function_calls"))
    )
    return count_field_types(database.read("calls"), "function_name")


def document_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payloads as typed JSON and return each line with its reimported document."""
    documents = parse_call_documents(read_table(spark, data_dir, "function_calls"))
    imported = import_documents(
        export_documents(documents, make_unique_path(spark, "export"))
    )
    return imported.select(
        "item_json", canonical_json(col("document")).alias("document_json")
    )


def catalog_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate two databases, drop ``log_lines`` and count the rows in each collection."""
    tables_by_database = {
        "storage": ["object_listings", "storage_events", "item_writes"],
        "logs": ["operation_log", "log_lines"],
    }
    databases = {name: _create_database(spark, name) for name in tables_by_database}
    load_tasks = [
        partial(databases[name].append, table, read_table(spark, data_dir, table))
        for name, tables in tables_by_database.items()
        for table in tables
    ]
    run_concurrently(spark, *load_tasks)
    databases["logs"].drop("log_lines")
    return count_collection_rows(spark, databases)


def _get_latest_files(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    uploads = filter_by_bucket(stored_files(spark, data_dir), "files")
    return get_latest_uploads(uploads.filter(has_extension("object_key", extension)))


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        lit("annotazione").alias("tipo"),
        col("text").alias("testo"),
        lit(NOW.isoformat()).alias("creato_il"),
        col("source").alias("fonte"),
    )


def _create_database(spark: SparkSession, prefix: str) -> Database:
    return Database(
        spark, f"{prefix}_{uuid.uuid4().hex}", make_unique_path(spark, prefix)
    )
