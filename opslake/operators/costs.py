"""Compute usage and cost of functions, logs, APIs, events and storage from raw records."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    isnotnull,
    last_day,
    lit,
    map_from_arrays,
    nullifzero,
    octet_length,
    regexp_extract,
    trunc,
    when,
)

from opslake.functions.times import utc_date
from opslake.operators.logs import FUNCTION_GROUPS
from opslake.operators.traffic import filter_access_rows

GB = 2**30

_BILLED_DURATION_PATTERN = r"\tBilled Duration: (\d+) ms(?:\t|\z)"


@dataclass(frozen=True)
class Prices:
    """Unit prices in USD by meter: per invocation, GB-second, GB, request, event and GB-month."""

    invocations: float = 0.0000002
    compute: float = 0.0000166667
    log_ingest: float = 0.50
    api_requests: float = 0.0000035
    events: float = 0.000001
    storage: float = 0.023


def meter_usage(
    log_lines: DataFrame,
    request_log: DataFrame,
    events: DataFrame,
    listings: DataFrame,
    memory_gb: float = 0.5,
) -> DataFrame:
    """Compute ``quantity`` per ``meter``, ``resource`` and ``usage_day`` from distinct records.

    Function usage comes from REPORT log lines, assuming ``memory_gb`` of memory. Each storage scan
    is prorated as one day of its month; days without a scan are not filled in.
    """
    log_group = col("log_group")
    message = col("message")
    is_report = log_group.startswith(FUNCTION_GROUPS) & message.startswith(
        "REPORT RequestId:"
    )
    billed_ms = coalesce(
        regexp_extract(message, _BILLED_DURATION_PATTERN, 1).try_cast("double"), lit(0)
    )
    message_bytes = octet_length(message).alias("size")
    log_usage = _aggregate_usage(
        log_lines,
        [log_group, utc_date("logged_at")],
        ["line_id", when(is_report, billed_ms).alias("ms"), message_bytes],
        invocations=nullifzero(count("ms")),
        compute=F.sum("ms") / 1000 * memory_gb,
        log_ingest=F.sum("size") / GB,
    )
    api_usage = _aggregate_usage(
        filter_access_rows(request_log).filter(col("site").startswith("api-")),
        [col("site"), utc_date("requested_at")],
        ["request_id"],
        api_requests=count("*"),
    )
    event_usage = _aggregate_usage(
        events,
        [col("event_source"), utc_date("received_at")],
        ["event_id"],
        events=count("*"),
    )
    stored_gb = F.sum(col("size_bytes").cast("decimal(20,0)")).cast("double") / GB
    storage_usage = _aggregate_usage(
        listings,
        [col("bucket"), col("scan_date")],
        ["object_key", "size_bytes"],
        storage=stored_gb / dayofmonth(last_day("usage_day")),
    )
    return log_usage.union(api_usage).union(event_usage).union(storage_usage)


def price_usage(usage: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """Add ``cost_usd`` and its month-to-date total per meter and resource."""
    by_meter = asdict(prices)
    price_map = map_from_arrays(
        lit(list(by_meter)), lit([*map(float, by_meter.values())])
    )
    month_window = Window.partitionBy("meter", "resource", trunc("usage_day", "month"))
    priced = usage.withColumn("cost_usd", col("quantity") * price_map[col("meter")])
    month_to_date = F.sum("cost_usd").over(month_window.orderBy("usage_day"))
    return priced.withColumn("month_to_date_usd", month_to_date)


def _aggregate_usage(
    df: DataFrame,
    group_keys: list[Column],
    columns: list[Column | str],
    /,
    **meters: Column,
) -> DataFrame:
    """Aggregate each meter over distinct ``columns`` per resource and day, dropping null totals."""
    resource, day = group_keys
    projected = df.select(resource.alias("resource"), day.alias("usage_day"), *columns)
    quantities = (total.cast("double").alias(name) for name, total in meters.items())
    totals = projected.distinct().groupBy("resource", "usage_day").agg(*quantities)
    usage = totals.unpivot(["resource", "usage_day"], list(meters), "meter", "quantity")
    return usage.select("meter", "resource", "usage_day", "quantity").filter(
        isnotnull("quantity")
    )
