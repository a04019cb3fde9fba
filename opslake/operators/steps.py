"""Runs user-supplied processing steps and records their failures as row-level errors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    try_validate_utf8,
    when,
)

from opslake.execution import checkpoint, flat_map_rows
from opslake.functions.conditions import first_matching_case
from opslake.functions.payloads import to_json_object

# A step returns its input rows with a string column ``result`` and, for failed rows, ``error``.
Step = Callable[[DataFrame], DataFrame]

_INFRASTRUCTURE_ERRORS = (ConnectionError, TimeoutError, MemoryError)
# SQLSTATE classes for errors caused by bad values: data exceptions and errors raised by the query.
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "P0")


def make_row_step(row_fn: Callable[[dict], object]) -> Step:
    """Create a step that calls ``row_fn`` on each row, as a dict, and stores the result as JSON.

    An exception fails only its own row, unless it is an infrastructure error. This is the slow
    path: prefer a step built from column expressions.
    """

    def process_row(row: dict) -> Iterator[tuple]:
        try:
            outcome = json.dumps(row_fn(row), default=str), None
        except _INFRASTRUCTURE_ERRORS:
            raise
        except Exception as error:
            outcome = None, f"{type(error).__name__}: {error}"
        yield outcome

    def step(df: DataFrame) -> DataFrame:
        packed = df.withColumn("_row", struct("*"))
        return flat_map_rows(
            packed, ["_row"], process_row, "result string, error string"
        )

    return step


def validate_text(files: DataFrame) -> DataFrame:
    """Validate that ``content`` is UTF-8 and count its characters and lines. Usable as a step."""
    text = try_validate_utf8(col("content").cast("string"))
    is_unterminated = (text != "") & ~text.endswith("\n")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    counts = to_json_object(
        char_count=length(text), line_count=newline_count + is_unterminated.cast("int")
    )
    error = first_matching_case(
        {
            "the file is missing or unreadable": isnull("content"),
            "not UTF-8": text.isNull(),
        }
    )
    return files.withColumns({"result": when(text.isNotNull(), counts), "error": error})


def run_step(
    df: DataFrame, step: Step | None, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Run ``step``, returning ``keep_cols`` (default: all), ``result``, ``error`` and ``status``.

    Each row's outcome is independent of the others. If a bad value makes the step raise, the batch
    is bisected until the failing rows are isolated. This costs several jobs per failing row, so a
    step should report expected failures in ``error``. A step that cannot be planned fails every
    row. Any other failure, such as a storage error, is re-raised so that the batch is retried.
    """
    keep_cols = df.columns if keep_cols is None else list(keep_cols)

    def with_outcome(batch: DataFrame, error: Exception | None = None) -> DataFrame:
        defaults = {"result": None, "error": error and format_error(error)}
        missing_cols = {
            n: lit(v).cast("string")
            for n, v in defaults.items()
            if n not in batch.columns
        }
        return batch.withColumns(missing_cols).select(
            *keep_cols, "result", "error", _status()
        )

    def run_or_bisect(batch: DataFrame) -> DataFrame:
        try:
            return checkpoint(with_outcome(step(batch)))
        except PySparkException as error:
            if not _is_data_error(error):
                raise
            outcomes = [run_or_bisect(half) for half in _bisect_rows(batch)] or [
                with_outcome(batch, error)
            ]
            return reduce(DataFrame.union, outcomes)

    if step is None:
        return with_outcome(df)
    try:
        step(df.limit(0))
    except (*_INFRASTRUCTURE_ERRORS, OSError, Py4JError):
        raise
    except Exception as error:
        return with_outcome(df, error)
    return run_or_bisect(df)


def format_error(error: Exception) -> str:
    """Format an exception as one line, without the stack trace that Spark adds to its messages."""
    lines = str(error).strip().splitlines() or [""]
    is_traceback = isinstance(error, PythonException)
    return lines[-1] if is_traceback else f"{type(error).__name__}: {lines[0]}"


def _status() -> Column:
    return when(isnull("error"), "success").otherwise("error").alias("status")


def _is_data_error(error: PySparkException) -> bool:
    if isinstance(error, PythonException):
        return not format_error(error).startswith(
            ("OSError", "Connection", "Timeout", "Memory")
        )
    return (error.getSqlState() or "").startswith(_DATA_ERROR_SQLSTATE_CLASSES)


def _bisect_rows(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into two non-empty parts, or return an empty list if it has at most one row."""
    indexed = checkpoint(df.withColumn("_number", monotonically_increasing_id()))
    min_id, max_id = indexed.agg(F.min("_number"), F.max("_number")).first()
    if min_id == max_id:
        return []
    in_lower_half = col("_number") <= (min_id + max_id) // 2
    return [
        indexed.filter(cond).drop("_number") for cond in (in_lower_half, ~in_lower_half)
    ]
