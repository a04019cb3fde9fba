"""Standard table schemas and readers. Each is a file or folder at ``<data_dir>/<name>.parquet``.

All built-in queries and jobs start by reading a table, so the readers also configure the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.session import prepare_session

SCHEMAS = {
    "stored_files": """
        file_id bigint, bucket string, object_key string, uploaded_at timestamp,
        size_bytes bigint, content_type string, content binary""",
    "csv_records": "object_key string, record_no bigint, record_text string",
    "object_listings": """
        object_key string, bucket string, scan_date date, size_bytes bigint,
        last_modified timestamp, etag string, storage_class string, content_type string,
        blob_type string, tags array<struct<name: string, value: string>>""",
    "storage_events": """
        event_id string, event_source string, event_type string, event_time timestamp,
        received_at timestamp, failed_attempts int,
        detail struct<
            bucket: struct<name: string>, object: struct<key: string, size: bigint>,
            reason: string, request_parameters: struct<bucket_name: string, key: string>>,
        subject string, event_data string""",
    "function_calls": "call_id bigint, function_name string, called_at timestamp, payload string",
    "item_writes": """
        write_id bigint, user_id string, verb string, written_at timestamp, received_at timestamp,
        replica_region string, email string, account_status string, created_at bigint,
        expires_at bigint, credit decimal(12,2)""",
    "operation_log": """
        entry_id string, epoch_seconds decimal(16,6), operation string, details string,
        outcome string""",
    "log_lines": """
        line_id bigint, log_group string, logged_at timestamp, received_at timestamp,
        message string""",
    "request_log": """
        request_id bigint, client_ip string, requested_at timestamp, received_at timestamp,
        category string, site string, country string, api_key_id string, http_method string,
        uri string, user_agent string, status_code string, duration_ms double,
        response_bytes bigint, waf_action string, probe_round bigint""",
    "metric_points": """
        resource_name string, metric_namespace string, metric_name string, measured_at timestamp,
        received_at timestamp, metric_value double""",
    "event_rules": """
        rule_name string, rule_kind string, event_sources array<string>, event_types array<string>,
        bucket_names array<string>, key_prefixes array<string>, subject_begins string,
        subject_ends string, case_sensitive boolean,
        contains_filters array<struct<field: string, terms: array<string>>>""",
    "alarm_rules": """
        rule_name string, metric_namespace string, metric_name string, resource_name string,
        statistic string, comparison string, threshold double, period_seconds int,
        evaluation_periods int""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema if it is not a standard table."""
    prepare_session(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a standard table, optionally limiting each micro-batch by file count or bytes."""
    prepare_session(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **build_batch_limit_options(max_files, max_bytes)
    )
    # The file source rejects a single-file path, but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def build_batch_limit_options(
    max_files: int | None, max_bytes: int | None
) -> dict[str, int]:
    """Build the file source options that limit a micro-batch by file count or bytes."""
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    return {option: limit for option, limit in limits.items() if limit is not None}
