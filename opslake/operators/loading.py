"""Validate delimited files for loading into text tables, and assign ids to the loaded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    col,
    count_if,
    exists,
    forall,
    get,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import first_matching_case, holds
from opslake.functions.delimited import field_named
from opslake.functions.text import is_identifier
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.ordered import row_number, scan_in_order

DEFAULT_TABLE = "imported_data"
RESERVED_COLUMNS = ["id", "created_at"]
MAX_VALUE_LENGTH = 255


def table_name_from_key(key: Column) -> Column:
    """Extract the table from ``<folder>/<table>/<file>``; shorter keys use the default table."""
    segments = split(key, "/")
    return when(size(segments) >= 3, get(segments, 1)).otherwise(DEFAULT_TABLE)


def profile_files(records: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Compute per-file validation statistics in one pass, without shuffling raw records.

    ``records`` has ``record_no`` and ``fields``, which is null for undecodable text. The result has
    ``column_names``, ``good_rows``, ``malformed_rows`` and the flags ``bad_encoding``,
    ``bad_header`` and ``value_too_long``.
    """
    is_data = col("record_no") > 1
    fields = col("fields")
    column_names = transform(fields, lambda name: lower(trim(name)))
    has_long_value = exists(fields, lambda value: length(value) > MAX_VALUE_LENGTH)
    # The header's field count is not known yet, so count records per width and match it afterwards.
    by_width = records.groupBy(
        *file_keys,
        array_size(fields).alias("width"),
        when(col("record_no") == 1, column_names).alias("header"),
    ).agg(
        count_if(is_data).alias("rows"),
        bool_or(is_data & has_long_value).alias("too_long"),
    )
    with_header = (
        by_width.repartition(*file_keys)
        .groupBy(*file_keys, "width")
        .agg(*(F.max(name).alias(name) for name in ("header", "rows", "too_long")))
    )
    matches_header = col("header").isNotNull()
    profiles = with_header.groupBy(*file_keys).agg(
        F.max("header").alias("column_names"),
        F.sum(when(matches_header, col("rows")).otherwise(0)).alias("good_rows"),
        F.sum(when(matches_header, 0).otherwise(col("rows"))).alias("malformed_rows"),
        bool_or(col("width").isNull()).alias("bad_encoding"),
        bool_or(matches_header & col("too_long")).alias("value_too_long"),
    )
    return profiles.withColumn("bad_header", ~_is_valid_header(col("column_names")))


def validate_files(
    profiles: DataFrame, existing_tables: DataFrame | None = None
) -> DataFrame:
    """Validate each profiled file against its ``target_table`` and return its ``outcome``.

    A table's ``table_columns`` and ``last_id`` come from ``existing_tables``. A new table takes its
    schema from its first file, by ``object_key``, with a valid header. ``rows_inserted`` and
    ``rows_skipped`` are 0 unless the file is loaded.
    """
    profiles = checkpoint(profiles)
    is_invalid_table = ~is_identifier(col("target_table"))
    candidates = profiles.filter(~is_invalid_table & ~col("bad_header")).select(
        "target_table",
        "object_key",
        col("column_names").alias("table_columns"),
        lit(0).cast("long").alias("last_id"),
    )
    if existing_tables is not None:
        # Existing tables have a null object_key, which sorts first and so takes precedence.
        candidates = candidates.unionByName(
            existing_tables.fillna(0), allowMissingColumns=True
        )
    first = F.min(struct("object_key", "table_columns", "last_id"))
    table_definitions = candidates.groupBy("target_table").agg(
        first["table_columns"].alias("table_columns"), first["last_id"].alias("last_id")
    )
    outcome = first_matching_case(
        {
            "bad_table": is_invalid_table,
            "bad_encoding": col("bad_encoding"),
            "bad_header": col("bad_header"),
            "unknown_column": size(array_except("column_names", "table_columns")) > 0,
            "value_too_long": col("value_too_long"),
        },
        otherwise="loaded",
    )
    joined = join_lookup(profiles, table_definitions, ["target_table"], "left")
    is_loaded = col("outcome") == "loaded"
    return joined.withColumn("outcome", outcome).select(
        "object_key",
        "target_table",
        "outcome",
        when(is_loaded, col("good_rows")).otherwise(0).alias("rows_inserted"),
        when(is_loaded, col("malformed_rows")).otherwise(0).alias("rows_skipped"),
        "column_names",
        "table_columns",
        "last_id",
    )


def filter_valid_records(
    records: DataFrame, file_outcomes: Lookup, file_keys: Sequence[str]
) -> DataFrame:
    """Filter to the data records of loaded files whose field count matches ``column_names``."""
    joined = file_outcomes.onto(records.filter(col("record_no") > 1), file_keys)
    matches_header = size("fields") == size("column_names")
    return joined.filter((col("outcome") == "loaded") & matches_header)


def assign_row_ids(records: DataFrame, file_outcomes: Lookup) -> DataFrame:
    """Return the rows of files accepted by ``validate_files``, in table order, with gapless ids."""
    header = col("column_names")
    fields = col("fields")
    reordered = transform(
        "table_columns", lambda name: field_named(header, fields, name)
    )
    values = when(header == col("table_columns"), fields).otherwise(reordered)
    valid_records = filter_valid_records(records, file_outcomes, ["object_key"]).select(
        "target_table",
        "object_key",
        "record_no",
        "last_id",
        values.alias("cell_values"),
    )
    return scan_in_order(
        valid_records,
        ["target_table"],
        ["object_key", "record_no"],
        {"place": row_number(), "id": col("last_id") + col("place")},
        sample_from=file_outcomes.onto(
            records.select("object_key", "record_no"), ["object_key"]
        ),
    ).select("target_table", "id", "object_key", "record_no", "cell_values")


def _is_valid_header(column_names: Column) -> Column:
    return holds(
        (size(column_names) > 0)
        & forall(column_names, is_identifier)
        & (
            size(array_except(column_names, lit(RESERVED_COLUMNS)))
            == size(column_names)
        )
    )
