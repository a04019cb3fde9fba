"""Parse and validate file service request payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    format_string,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    size,
    to_variant_object,
    trim,
    try_variant_get,
    upper,
    when,
)

from opslake.functions.conditions import first_matching_case, holds
from opslake.functions.paths import (
    folder_prefix,
    has_extension,
    key_problem,
    url_decode,
)
from opslake.functions.payloads import (
    as_number,
    as_string,
    as_string_array,
    integer_text,
    is_missing,
    to_json_object,
    parse_json,
    with_parsed_json,
)
from opslake.functions.text import is_non_empty, is_identifier, strip
from opslake.operators.joins import join_lookup
from opslake.operators.keys import latest_by_key
from opslake.operators.paging import MAX_PAGE_ROWS
from opslake.operators.shaping import missing_fields
from opslake.operators.uploads import UPLOAD_ORDER

DEFAULT_GRANT_SECONDS = 3600
MAX_GRANT_SECONDS = 604_800
DEFAULT_SEARCH_LIMIT, MAX_SEARCH_LIMIT = 50, 500
DEFAULT_PAGE_ROWS = 100
DEFAULT_TRANSFER_PORT = 22
TRANSFER_FIELDS = ["s3_key", "sftp_host", "sftp_username", "sftp_remote_path"]


def get_function_calls(calls: DataFrame, function_name: str) -> DataFrame:
    """Return a function's distinct calls, with JSON object payloads parsed into ``request``."""
    function_calls = calls.filter(col("function_name") == function_name)
    distinct_calls = function_calls.select("call_id", "called_at", "payload").distinct()
    return with_parsed_json(distinct_calls, "request", col("payload"))


def parse_call_documents(calls: DataFrame) -> DataFrame:
    """Return ``function_name`` and a VARIANT ``document`` per distinct call with a JSON object."""
    distinct_calls = calls.select("call_id", "function_name", "payload").distinct()
    parsed = with_parsed_json(distinct_calls, "request", col("payload")).filter(
        isnotnull("request")
    )
    return parsed.select(
        "function_name", to_variant_object("request").alias("document")
    )


def request_field(name: str) -> Column:
    """Return a field of the parsed ``request`` column."""
    return col("request")[name]


def grant_ttl_seconds() -> Column:
    """Return the upload grant's TTL in seconds, or null if the requested TTL is invalid."""
    requested_ttl = request_field("expires_in")
    seconds = when(requested_ttl.isNull(), DEFAULT_GRANT_SECONDS).otherwise(
        integer_text(requested_ttl).try_cast("int")
    )
    return when(seconds.between(1, MAX_GRANT_SECONDS), seconds)


def check_upload_requests(calls: DataFrame) -> DataFrame:
    """Return each upload request's validation ``outcome``, with filename and TTL if accepted."""
    requests = get_function_calls(calls, "presigned_url").withColumns(
        {
            "filename": strip(as_string(request_field("filename"))),
            "expires_in": grant_ttl_seconds(),
        }
    )
    outcome = coalesce(
        when(_is_not_an_object(), "bad_json"),
        key_problem(col("filename")),
        when(col("expires_in").isNull(), "bad_expiry").otherwise("accepted"),
    )
    return requests.withColumn("outcome", outcome).select(
        "call_id",
        "outcome",
        *_null_unless_outcome("accepted", "filename", "expires_in"),
        "payload",
    )


def validate_page_requests(calls: DataFrame) -> DataFrame:
    """Return each table page request's ``outcome``, with normalized parameters if accepted."""

    def get_string(name: str, default: str | None) -> Column:
        return when(is_missing(request_field(name)), default).otherwise(
            as_string(request_field(name))
        )

    def get_integer(name: str, default: int) -> Column:
        parsed = integer_text(request_field(name), quoted=r"[+-]?\d+").try_cast("long")
        return when(is_missing(request_field(name)), default).otherwise(parsed)

    params = {
        "table_name": get_string("table_name", ""),
        "order_by": get_string("order_by", "id"),
        "order_dir": upper(get_string("order_dir", "DESC")),
        "page_limit": get_integer("limit", DEFAULT_PAGE_ROWS),
        "page_offset": get_integer("offset", 0),
    }
    outcome = first_matching_case(
        {
            "bad_json": _is_not_an_object(),
            "bad_number": col("page_limit").isNull() | col("page_offset").isNull(),
            "missing_table": col("table_name") == "",
            "bad_table": ~is_identifier(col("table_name")),
            "bad_order_by": ~is_identifier(col("order_by")),
            "bad_direction": ~holds(col("order_dir").isin("ASC", "DESC")),
        },
        otherwise="accepted",
    )
    return (
        get_function_calls(calls, "read_from_rds")
        .withColumns(params)
        .withColumn("outcome", outcome)
        .withColumn("page_limit", least("page_limit", lit(MAX_PAGE_ROWS)))
        .withColumn("page_offset", greatest("page_offset", lit(0)))
        .select("call_id", "outcome", *_null_unless_outcome("accepted", *params))
    )


def validate_transfer_requests(calls: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each SFTP request's ``outcome``, with source, destination and file size if ready."""
    port = request_field("sftp_port")
    requests = get_function_calls(calls, "sftp_send").select(
        "call_id",
        *(as_string(request_field(name)).alias(name) for name in TRANSFER_FIELDS),
        when(port.isNull(), DEFAULT_TRANSFER_PORT)
        .otherwise(integer_text(port, quoted=r"\d+").try_cast("int"))
        .alias("sftp_port"),
        (~is_missing(request_field("sftp_host_key"))).alias("host_key_given"),
    )
    sizes = uploads.select(
        col("object_key").alias("s3_key"),
        octet_length("content").cast("long").alias("file_size"),
        *UPLOAD_ORDER,
    )
    latest_sizes = latest_by_key(sizes, ["s3_key"], UPLOAD_ORDER).drop(*UPLOAD_ORDER)
    outcome = first_matching_case(
        {
            "bad_port": col("sftp_port").isNull(),
            "missing_fields": size("missing_fields") > 0,
            "not_found": col("file_size").isNull(),
        },
        otherwise="ready",
    )
    detail_columns = [
        "s3_key",
        "sftp_host",
        "sftp_port",
        "sftp_remote_path",
        "file_size",
        "host_key_given",
    ]
    return (
        join_lookup(requests, latest_sizes, ["s3_key"], "left")
        .withColumn(
            "missing_fields", missing_fields({n: col(n) for n in TRANSFER_FIELDS})
        )
        .withColumn("outcome", outcome)
        .select(
            "call_id",
            "outcome",
            "missing_fields",
            *_null_unless_outcome("ready", *detail_columns),
        )
    )


def solve_triangles(calls: DataFrame) -> DataFrame:
    """Return each calculator request's ``outcome``, with right triangle measurements if valid."""
    a, b = col("cateto_a"), col("cateto_b")
    outcome = first_matching_case(
        {
            "bad_json": _is_not_an_object(),
            "missing": is_missing(request_field("cateto_a"))
            | is_missing(request_field("cateto_b")),
            "not_number": a.isNull() | b.isNull(),
            "not_positive": (a <= 0) | (b <= 0),
        },
        otherwise="ok",
    )
    legs = {name: as_number(request_field(name)) for name in ("cateto_a", "cateto_b")}
    measurements = {
        "hypotenuse": _round_half_up(hypot(a, b), 2),
        "hypotenuse_fine": _round_half_up(hypot(a, b), 6),
        "perimeter": _round_half_up(a + b + hypot(a, b), 2),
        "area": _round_half_up(a * b / 2, 2),
    }
    return (
        get_function_calls(calls, "calculate")
        .withColumns(legs)
        .withColumns({"outcome": outcome, **measurements})
        .select("call_id", "outcome", *_null_unless_outcome("ok", *legs, *measurements))
    )


def parse_search_requests(calls: DataFrame) -> DataFrame:
    """Parse filename searches into ``search_name``, ``limit`` and any validation ``error``."""
    requested_limit = integer_text(request_field("limit"), quoted=r"\d+").try_cast(
        "double"
    )
    requests = get_function_calls(calls, "search_files").withColumns(
        {
            "search_name": lower(trim(as_string(request_field("name")))),
            "limit": when(
                request_field("limit").isNull(), DEFAULT_SEARCH_LIMIT
            ).otherwise(requested_limit),
        }
    )
    error = first_matching_case(
        {
            "bad_json": _is_not_an_object(),
            "missing_name": ~is_non_empty(col("search_name")),
            "bad_limit": ~holds(col("limit") >= 1),
        }
    )
    limit = least("limit", lit(MAX_SEARCH_LIMIT)).try_cast("int")
    return requests.select(
        "call_id", "search_name", limit.alias("limit"), error.alias("error")
    )


def parse_listing_requests(
    calls: DataFrame, function_name: str, plus_is_space: bool
) -> DataFrame:
    """Return listing calls that specify a ``bucket``, with the URL-decoded path as ``prefix``."""
    prefix = folder_prefix(url_decode(as_string(request_field("path")), plus_is_space))
    requests = get_function_calls(calls, function_name).select(
        "call_id",
        as_string(request_field("bucket")).alias("bucket"),
        prefix.alias("prefix"),
    )
    return requests.filter(col("bucket").isNotNull())


def parse_sheet_requests(calls: DataFrame) -> DataFrame:
    """Parse Excel-to-CSV requests into the workbook's ``object_key`` and a sheet name or index.

    ``refusal`` holds any validation error found before the workbook is read.
    """
    sheet = request_field("sheet_name")
    key = col("object_key")
    rejection_reason = first_matching_case(
        {
            "bad_request": ~is_non_empty(key),
            "bad_extension": ~has_extension(key, "xlsx", "xls"),
        }
    )
    requests = get_function_calls(calls, "excel_to_csv").select(
        "call_id",
        "called_at",
        as_string(request_field("excel_key")).alias("object_key"),
        as_string(sheet).alias("tab_name"),
        when(sheet.isNull(), 0)
        .otherwise(integer_text(sheet).try_cast("int"))
        .alias("tab_index"),
    )
    return requests.withColumn("refusal", rejection_reason)


def extract_lookup_keys(calls: DataFrame) -> DataFrame:
    """Explode each batch lookup into one row per distinct requested ``user_id``."""
    user_id = explode(array_distinct(as_string_array(request_field("keys"))))
    return get_function_calls(calls, "batch_get").select(
        "call_id", user_id.alias("user_id")
    )


def extract_scan_cursors(calls: DataFrame) -> DataFrame:
    """Return each batch lookup's first key as a scan ``cursor``, or null if it is not a string."""
    first_key = try_variant_get(request_field("keys"), "$[0]", "variant")
    requests = get_function_calls(calls, "batch_get").filter(~_is_not_an_object())
    return requests.select("call_id", as_string(first_key).alias("cursor"))


def extract_file_paths(calls: DataFrame) -> DataFrame:
    """Extract non-empty ``file_path`` values from transfer and conversion requests."""
    transfers, conversions = (
        get_function_calls(calls, function).select(
            "call_id", as_string(request_field(field)).alias("file_path")
        )
        for function, field in (("sftp_send", "s3_key"), ("excel_to_csv", "excel_key"))
    )
    return transfers.union(conversions).filter(is_non_empty(col("file_path")))


def build_call_log_entries(calls: DataFrame) -> DataFrame:
    """Build an operation log entry per distinct call; only JSON object payloads log success."""
    error = when(parse_json(col("payload")).isNull(), "payload is not a JSON object")
    validated = calls.distinct().withColumn("error", error)
    return validated.select(
        col("function_name").alias("operation"),
        col("called_at").alias("at"),
        to_json_object("call_id", "payload", "error").alias("details"),
        when(col("error").isNull(), "success").otherwise("error").alias("outcome"),
    )


def _is_not_an_object() -> Column:
    return col("request").isNull()


def _null_unless_outcome(outcome: str, *columns: str) -> list[Column]:
    return [when(col("outcome") == outcome, col(name)).alias(name) for name in columns]


def _round_half_up(value: Column, scale: int) -> Column:
    """Round half up, first to 15 significant digits so float error cannot round a tie down."""
    return F.round(format_string("%.14e", value).try_cast("double"), scale)
