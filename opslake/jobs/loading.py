"""Loads delimited files, sheets and archive members into tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    max_by,
    nullif,
    transform,
)

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.conditions import first_matching_case
from opslake.functions.delimited import split_record
from opslake.functions.text import require_identifier
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.loading import (
    filter_valid_records,
    validate_files,
    assign_row_ids,
    profile_files,
    table_name_from_key,
)
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table, TableNotFound
from opslake.sources.archives import read_member_records
from opslake.sources.delimited import read_valid_files
from opslake.sources.workbooks import read_workbooks

IMPORT_PREFIX = "imports/"


class TableLoader:
    """Loads files into a folder of tables with string columns plus ``id`` and ``created_at``.

    Each load writes all rows once, partitioned by target table, with their values in an array;
    column names are applied on read. Appending the validation results to ``files`` then commits
    the load, so every file is loaded atomically. Files that are already loaded are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files = Table(spark, f"{folder}/files")
        self._rows = Table(spark, f"{folder}/rows", partition_by=["target_table"])

    def read(self, table: str) -> DataFrame:
        """Read a loaded table with its column names. Raises ``TableNotFound`` if it is missing."""
        is_target = col("target_table") == require_identifier(table)
        definition = (
            self.files.read().filter(is_target).select("table_columns").dropna().first()
        )
        if definition is None:
            raise TableNotFound(f"table {table} does not exist")
        columns = [
            get("cell_values", i).alias(name) for i, name in enumerate(definition[0])
        ]
        committed = self._rows.read_batches(self.files.batches())
        return committed.filter(is_target).select("id", *columns, "created_at")

    def load_folder(self, source: str) -> DataFrame:
        """Load the CSV files under ``source``, using each subfolder's name as the target table."""
        records, corrupt_files = read_valid_files(
            self.spark, source, ",", IMPORT_PREFIX
        )
        rejected = corrupt_files.withColumnRenamed("problem", "outcome").withColumn(
            "target_table", table_name_from_key(col("object_key"))
        )
        return self.load(_parse_import_records(records), refused=rejected)

    def load_delimited(self, records: DataFrame) -> DataFrame:
        """Load the CSV ``records`` whose object key starts with ``imports/``."""
        return self.load(_parse_import_records(records))

    def load_sheets(
        self, uploads: DataFrame, sheet: str, table: str, columns: Sequence[str]
    ) -> DataFrame:
        """Load the named sheet from each workbook into one table with fixed columns."""
        workbooks = read_workbooks(uploads.select("object_key", "content"), sheet)
        target = lit(table).alias("target_table")
        fields = transform("fields", lambda text: coalesce(text, lit(""))).alias(
            "fields"
        )
        outcome = first_matching_case(
            {
                "unreadable": col("problem").isNotNull(),
                "no_sheet": ~array_contains("sheet_names", sheet),
                "bad_header": col("last_row") == 0,
            }
        )
        return self.load(
            workbooks.records().select("object_key", target, "record_no", fields),
            declared={table: columns},
            refused=workbooks.books.select(
                "object_key", target, outcome.alias("outcome")
            ).dropna(),
        )

    def load(
        self,
        records: DataFrame,
        declared: Mapping[str, Sequence[str]] | None = None,
        refused: DataFrame | None = None,
    ) -> DataFrame:
        """Load records with ``object_key``, ``target_table``, ``record_no`` and ``fields``.

        ``declared`` sets the columns of new tables, which are otherwise inferred from their first
        file. ``refused`` lists rejected files that produced no records, to be reported with the
        other files. Returns the newly loaded rows with their source file and record number.
        """
        known_tables = self._known_tables(declared or {})
        if self.files.exists():
            loaded = (
                self.files.read()
                .filter(col("outcome") == "loaded")
                .select("object_key")
            )
            records = join_lookup(records, loaded, ["object_key"], "left_anti")
        validation_lookup = Lookup(
            validate_files(
                profile_files(records, ["object_key", "target_table"]), known_tables
            )
        )
        rows = assign_row_ids(records.drop("target_table"), validation_lookup)
        file_results = validation_lookup.rows
        if refused is not None:
            file_results = file_results.unionByName(
                refused, allowMissingColumns=True
            ).fillna(0)

        batch_id = f"load-{uuid.uuid4().hex}"
        stored = self._rows.append(
            rows.withColumn("created_at", current_timestamp()), batch_id
        )
        self.files.append(file_results, batch_id)
        column_names = col("table_columns").alias("column_names")
        return validation_lookup.onto(
            stored.drop("target_table"), ["object_key"]
        ).select(
            "target_table", "id", "object_key", "record_no", column_names, "cell_values"
        )

    def _known_tables(self, declared: Mapping[str, Sequence[str]]) -> DataFrame | None:
        """Return ``table_columns`` and ``last_id`` for each declared or existing table."""
        if not declared and not self.files.exists():
            return None
        schema = (
            "target_table string, table_columns array<string>, rows_inserted bigint"
        )
        rows = [(name, list(columns), None) for name, columns in declared.items()]
        tables = self.spark.createDataFrame(rows, schema)
        if self.files.exists():
            tables = tables.union(self.files.read().select(*tables.columns).dropna())
        return tables.groupBy("target_table").agg(
            max_by("table_columns", col("rows_inserted").isNotNull()).alias(
                "table_columns"
            ),
            F.sum("rows_inserted").alias("last_id"),
        )


def dry_run_imports(records: DataFrame, log: OperationLog) -> DataFrame:
    """Simulate loading the files under ``imports/`` into empty tables; log and return results."""
    profiles = profile_files(
        _parse_import_records(records), ["object_key", "target_table"]
    )
    count_columns = ["rows_inserted", "rows_skipped"]
    file_results = validate_files(profiles).select(
        "object_key", "target_table", "outcome", *count_columns
    )
    log_entries = file_results.select(
        col("object_key").alias("csv_key"),
        col("target_table").alias("table_name"),
        *count_columns,
        nullif("outcome", lit("loaded")).alias("error"),
    )
    log.record("upload_to_rds", log_entries)
    return file_results


def load_archived_files(
    archives: DataFrame, output_table: Table, refused: Table
) -> DataFrame:
    """Load the CSV members of ``archives``, accepting or rejecting each member as a whole."""
    keys = ["file_id", "member_no", "member_name"]
    records = checkpoint(
        read_member_records(archives.select("file_id", "size_bytes", "content"))
    )
    members = records.filter(col("member_no").isNotNull()).select(
        *keys, "record_no", split_record(col("record_text"), ",").alias("fields")
    )
    flags = ("bad_encoding", "bad_header", "value_too_long")
    outcome = first_matching_case(
        {flag: col(flag) for flag in flags}, otherwise="loaded"
    )
    profiles = profile_files(members, keys)
    validation_lookup = Lookup(
        profiles.select(*keys, outcome.alias("outcome"), "column_names")
    )
    rows = filter_valid_records(members, validation_lookup, keys).withColumnRenamed(
        "fields", "cell_values"
    )
    rows = rows.select(
        "file_id",
        "member_no",
        "record_no",
        "member_name",
        "column_names",
        "cell_values",
    )
    errors = records.select(*keys, "problem").union(
        validation_lookup.rows.select(*keys, "outcome")
    )
    errors = errors.filter(col("problem") != "loaded")
    # A member with an unclosed quote also fails the encoding check; prefer the quote error.
    errors = errors.groupBy(*keys).agg(F.max("problem").alias("problem"))
    stored, _ = run_concurrently(
        archives.sparkSession,
        lambda: output_table.replace(rows),
        lambda: refused.replace(errors),
    )
    return stored


def _parse_import_records(records: DataFrame) -> DataFrame:
    key = col("object_key")
    return records.filter(key.startswith(IMPORT_PREFIX)).select(
        key,
        table_name_from_key(key).alias("target_table"),
        "record_no",
        split_record(col("record_text"), ",").alias("fields"),
    )
