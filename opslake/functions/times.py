"""UTC date, period and formatting helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string to a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, the time representation that jobs use."""
    return timestamp_micros(lit(micros).cast("long"))


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def period_start(time: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned period that contains ``time``."""
    return timestamp_seconds(floor_to_multiple(unix_seconds(time), seconds))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``time``, regardless of clock changes such as DST."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def periods_between(start: Column | str, end: Column | str, seconds: int = 1) -> Column:
    """Count periods of ``seconds`` between two timestamps, rounding toward negative infinity."""
    elapsed = unix_micros(end) - unix_micros(start)
    return call_function(
        "div",
        floor_to_multiple(elapsed, seconds * MICROS_PER_SECOND),
        lit(seconds * MICROS_PER_SECOND),
    )


def within_last(time: Column, lookback: timedelta, now: datetime) -> Column:
    """True if ``time`` is in the interval ``(now - lookback, now]``."""
    return (time > lit(now - lookback)) & (time <= lit(now))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_text(time: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, like ``2025-03-01 08:05:09``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def format_iso_timestamp(
    time: Column | str, zone: str = "Z", micros: bool = False
) -> Column:
    """Format a timestamp like ``2025-03-01T08:05:09Z``, with ``zone`` as the UTC suffix."""
    parts = [translate(utc_text(time), " ", "T")]
    if micros:
        fraction = pmod(unix_micros(time), lit(MICROS_PER_SECOND)).cast("string")
        parts += [lit("."), lpad(fraction, 6, "0")]
    return concat(*parts, lit(zone))


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to decimal epoch seconds with microsecond precision."""
    return (unix_micros(time).cast("decimal(19,0)") / MICROS_PER_SECOND).cast(
        "decimal(16,6)"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp with microsecond precision."""
    return timestamp_micros((seconds * MICROS_PER_SECOND).cast("long"))
