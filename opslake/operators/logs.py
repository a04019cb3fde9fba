"""Parse, search and aggregate function logs, API access logs and the operation log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    max_by,
    regexp_extract,
    struct,
    substr,
    try_to_timestamp,
    when,
)

from opslake.functions.conditions import first_matching_case
from opslake.functions.payloads import (
    as_number,
    as_string,
    integer_text,
    is_string,
    with_parsed_json,
)
from opslake.functions.text import full_match, number_text
from opslake.functions.times import from_epoch_seconds, period_start, utc_date
from opslake.operators.keys import top_by_key

FUNCTION_GROUPS = "/functions/"
API_GROUPS = "/apis/"
ERROR_TAG = "[ERROR]"

# Maps access log JSON fields to output column names.
ACCESS_LOG_FIELDS = {
    "requestId": "request_id",
    "ip": "ip",
    "caller": "caller",
    "user": "user_name",
    "requestTime": "request_time",
    "httpMethod": "http_method",
    "resourcePath": "resource_path",
    "status": "status",
    "protocol": "protocol",
    "responseLength": "response_length",
}

_REQUEST_TIME_PATTERN = (
    r"\d\d/[A-Z][a-z]{2}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} [+-][01]\d[0-5]\d"
)
_DURATION_PATTERN = r"\tDuration: (\d+(?:\.\d+)?) ms(?:\t|\z)"


def filter_log_groups(logs: DataFrame, prefix: str, output_col: str) -> DataFrame:
    """Filter to log groups starting with ``prefix`` and add the suffix as ``output_col``."""
    log_group = col("log_group")
    return logs.filter(log_group.startswith(prefix)).withColumn(
        output_col, substr(log_group, lit(len(prefix) + 1))
    )


def has_error_tag() -> Column:
    """Return whether ``message`` contains ``ERROR_TAG`` (case-sensitive, including brackets)."""
    return col("message").contains(ERROR_TAG)


def parse_access_log(logs: DataFrame) -> DataFrame:
    """Parse the JSON ``message`` into typed columns and a rejection ``reason`` (null if valid)."""
    entry = col("entry")
    schema = f"struct<{', '.join(f'{field}: string' for field in ACCESS_LOG_FIELDS)}>"
    string_cols = {
        name: when(~entry[field].isin("", "-"), entry[field])
        for field, name in ACCESS_LOG_FIELDS.items()
    }

    def match_or_null(name: str, pattern: str) -> Column:
        return when(full_match(col(name), pattern), col(name))

    typed_cols = {
        "request_time": try_to_timestamp(
            match_or_null("request_time", _REQUEST_TIME_PATTERN),
            lit("dd/MMM/yyyy:HH:mm:ss Z"),
        ),
        "status": match_or_null("status", r"\d{3}").cast("int"),
        "response_length": match_or_null("response_length", r"\d+").try_cast("long"),
    }
    reason = first_matching_case(
        {
            "bad_json": entry.isNull(),
            "missing_request_id": col("request_id").isNull(),
            "bad_time": col("request_time").isNull(),
            "bad_status": col("status").isNull(),
        }
    )
    parsed = with_parsed_json(logs, "entry", col("message"), schema)
    return (
        parsed.withColumns(string_cols)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .drop("entry")
    )


def filter_requests_by_field(
    logs: DataFrame, field: str, value: str | int, since: datetime | None = None
) -> DataFrame:
    """Return distinct access log lines where ``field`` equals ``value`` as a string or number."""
    logs = logs.filter(col("log_group").startswith(API_GROUPS))
    if since is not None:
        logs = logs.filter(col("logged_at") >= lit(since))
    entry, target = col("entry"), lit(str(value))
    is_equal = when(
        is_string(entry[field]), entry[field].cast("string") == target
    ).otherwise(as_number(entry[field]) == target.try_cast("double"))
    matches = with_parsed_json(logs, "entry", col("message")).filter(is_equal)
    return matches.select(
        "line_id",
        "log_group",
        "logged_at",
        entry["requestId"].cast("string").alias("request_id"),
        entry["resourcePath"].cast("string").alias("resource_path"),
    ).distinct()


def find_latest_matches(
    logs: DataFrame, pattern: str, start: datetime, end: datetime, limit: int = 20
) -> DataFrame:
    """Return the latest lines per log group that match a regex between ``start`` and ``end``."""
    in_range = col("logged_at").between(lit(start), lit(end))
    columns = ["line_id", "logged_at", "message"]
    matches = logs.filter(in_range & col("message").rlike(pattern)).select(
        "log_group", *columns
    )
    newest_first = [desc("logged_at"), desc("line_id")]
    latest_matches = top_by_key(matches.distinct(), ["log_group"], newest_first, limit)
    return latest_matches.select("log_group", "position", *columns)


def compute_invocation_metrics(logs: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Compute invocation counts and durations per function and period from REPORT lines."""
    reports = logs.filter(col("message").startswith("REPORT RequestId:"))
    invocations = filter_log_groups(reports, FUNCTION_GROUPS, "function_name").select(
        "line_id",
        "function_name",
        period_start("logged_at", period_seconds).alias("period_start"),
        regexp_extract("message", _DURATION_PATTERN, 1)
        .try_cast("double")
        .alias("duration"),
    )
    return (
        invocations.distinct()
        .groupBy("function_name", "period_start")
        .agg(
            count("*").alias("invocations"),
            avg("duration").alias("avg_duration_ms"),
            F.max("duration").alias("max_duration_ms"),
        )
    )


def summarize_operations(entries: DataFrame) -> DataFrame:
    """Summarize entries, errors, inserted rows and the latest error per operation and day."""
    is_error = col("outcome") == "error"
    details = col("members")
    logged_at = from_epoch_seconds(col("epoch_seconds"))
    rows_inserted = when(
        ~is_error, integer_text(details["rows_inserted"]).try_cast("long")
    )
    error_sort_key = when(is_error, struct("epoch_seconds", "entry_id"))
    return (
        with_parsed_json(entries, "members", col("details"))
        .groupBy("operation", utc_date(logged_at).alias("log_date"))
        .agg(
            count("*").alias("entries"),
            count_if(is_error).alias("errors"),
            coalesce(F.sum(rows_inserted), lit(0)).alias("rows_inserted"),
            F.max(logged_at).alias("last_at"),
            max_by(as_string(details["error"]), error_sort_key).alias("last_error"),
        )
    )


def get_latest_operations(entries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest entries per operation, with the epoch time formatted as a JSON number."""
    newest_first = [desc("epoch_seconds"), desc("entry_id")]
    epoch_text = number_text(col("epoch_seconds")).alias("epoch_text")
    return top_by_key(entries, ["operation"], newest_first, limit).select(
        "operation", "position", "entry_id", epoch_text, "outcome", "details"
    )


def compute_stream_totals(entries: DataFrame, operations: Sequence[str]) -> DataFrame:
    """Sum the row counts logged by streams and count log entries for each of ``operations``."""
    count_fields = ["rows_read", "rows_written", "rows_skipped"]
    details = from_json("details", ", ".join(f"{name} bigint" for name in count_fields))
    stream_entries = entries.filter(col("operation").isin(list(operations)))
    stream_entries = stream_entries.select(
        "operation", "entry_id", details.alias("counts")
    )
    operation_col = explode(lit(list(operations))).alias("operation")
    all_operations = entries.sparkSession.range(1).select(operation_col)
    sums = (
        coalesce(F.sum(f"counts.{name}"), lit(0)).alias(name) for name in count_fields
    )
    combined = stream_entries.unionByName(all_operations, allowMissingColumns=True)
    return combined.groupBy("operation").agg(
        *sums, count("entry_id").alias("log_entries")
    )
