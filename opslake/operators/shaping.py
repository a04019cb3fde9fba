"""Small helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from opslake.functions.conditions import holds
from opslake.functions.payloads import JSON_OBJECT_TYPE
from opslake.functions.text import is_non_empty, lenient_utf8
from opslake.functions.times import utc_text
from opslake.functions.variants import json_type


def stringify(row: Column, schema: StructType) -> Column:
    """Convert a struct's non-JSON field types (timestamp, date, decimal, binary) to strings."""
    converters = {
        "timestamp": utc_text,
        "timestamp_ntz": lambda column: substring_index(column.cast("string"), ".", 1),
        "date": lambda column: column.cast("string"),
        "decimal": lambda column: column.cast("string"),
        "binary": lenient_utf8,
    }
    fields = [
        converters.get(field.dataType.typeName(), lit)(row[field.name]).alias(
            field.name
        )
        for field in schema
    ]
    return struct(*fields)


def count_field_types(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Count VARIANT ``document`` values per group, top-level field name and JSON type."""
    fields = explode(col("document").try_cast(JSON_OBJECT_TYPE)).alias(
        "member_name", "value"
    )
    value_type = json_type(col("value")).alias("value_type")
    grouped = documents.select(*group_cols, fields).groupBy(
        *group_cols, "member_name", value_type
    )
    return grouped.agg(count("*").alias("documents"))


def missing_fields(fields: Mapping[str, Column]) -> Column:
    """Return the names of the string ``fields`` that are null or empty, in the given order."""
    return array_compact(
        array(*(when(~is_non_empty(v), name) for name, v in fields.items()))
    )


def route(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null."""
    return df.filter(condition), df.filter(~holds(condition))
