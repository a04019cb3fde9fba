"""Read folders of delimited text files, including hidden files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    try_validate_utf8,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import first_matching_case
from opslake.functions.delimited import joined_lines, open_quote_pattern
from opslake.functions.text import full_match
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.ordered import previous_non_null, running_sum, scan_in_order
from opslake.operators.shaping import route
from opslake.sources.lines import SPLIT_BYTES, read_lines

_RECORD_KEY = ["object_key", "record_no"]


def read_valid_files(
    spark: SparkSession, folder: str, separator: str, key_prefix: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Return the records of fully valid files, and the ``problem`` of each invalid file."""
    records_df = read_records(spark, folder, separator, key_prefix)
    errors_df = records_df.select("object_key", "problem").dropna()
    invalid_files = Lookup(
        errors_df.groupBy("object_key").agg(F.max("problem").alias("problem"))
    )
    return (
        invalid_files.onto(records_df.drop("problem"), ["object_key"], "left_anti"),
        invalid_files.rows,
    )


def read_records(
    spark: SparkSession,
    folder: str,
    separator: str,
    key_prefix: str = "",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all files under a folder into the ``csv_records`` schema, regardless of their headers.

    ``object_key`` is ``key_prefix`` plus the relative path. Spark's multi-line CSV reader processes
    each file in a single task. This reader splits files into lines across tasks, then reassembles
    multi-line quoted fields. A record with invalid UTF-8 or an unclosed quote has null text and a
    ``problem``.
    """
    lines_df = read_lines(spark, folder, split_bytes).drop("last_modified")
    lines_df = lines_df.withColumn("object_key", concat(lit(key_prefix), "object_key"))
    numbered_df = checkpoint(_number_records(lines_df, separator))
    utf8_text = try_validate_utf8("value")
    line = when(col("ends"), regexp_replace(utf8_text, r"\r?\n?\z", "")).otherwise(
        utf8_text
    )
    single_line_df, remaining_df = route(
        numbered_df, col("starts") & col("ends") & utf8_text.isNotNull()
    )
    error_reason = first_matching_case(
        {
            "unclosed_quote": ~bool_or("ends"),
            "bad_encoding": bool_or(utf8_text.isNull()),
        }
    )
    malformed_df = (
        remaining_df.groupBy(*_RECORD_KEY).agg(error_reason.alias("problem")).dropna()
    )
    multiline_df = (
        join_lookup(remaining_df, malformed_df, _RECORD_KEY, "left_anti")
        .groupBy(*_RECORD_KEY)
        .agg(joined_lines("place", line))
    )
    valid_df = single_line_df.select(*_RECORD_KEY, line.alias("record_text")).union(
        multiline_df
    )
    return valid_df.unionByName(malformed_df, allowMissingColumns=True)


def _number_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add ``record_no`` and the ``starts`` and ``ends`` record boundary flags to each line.

    Whether a line ends inside quotes is computed for both possible starting states. Each line
    preserves, toggles or resets the quote state, so the state is the last reset plus later toggles.
    """
    line_variants = {"if_outside": col("value"), "if_inside": concat(lit('"'), "value")}
    pattern = open_quote_pattern(separator)
    lines_df = lines_df.withColumns(
        {name: full_match(text, pattern) for name, text in line_variants.items()}
    )
    open_if_outside, open_if_inside = map(col, line_variants)
    toggles = (open_if_outside & ~open_if_inside).cast("int")
    reset = when(
        open_if_outside == open_if_inside, open_if_outside.cast("int") + col("flips")
    )
    starts_record = (coalesce("reset", lit(0)) + col("flips") - toggles) % 2 == 0
    return scan_in_order(
        lines_df,
        ["object_key"],
        ["place"],
        {"flips": running_sum(toggles)},
        {"reset": previous_non_null(reset), "starts": starts_record},
        {
            "record_no": running_sum(col("starts").cast("int")),
            "ends": ~when(col("starts"), open_if_outside).otherwise(open_if_inside),
        },
    )
