"""Parse messages from the supported payload formats and format them for each sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    length,
    lit,
    unix_seconds,
    when,
)

from opslake.functions.conditions import first_matching_case
from opslake.functions.payloads import as_string, parse_json, with_parsed_json
from opslake.functions.times import utc_text

# These strings are in Italian to match what subscribers already receive.
DEFAULT_MESSAGE = "Messaggio di default da Lambda"
DEFAULT_SENDER = "System"
SUBJECT_FORMAT = "Nuovo Messaggio da %s - AWS Lambda"

MAX_SUBJECT_LENGTH = 100

_BODY_FORMAT = "Message %d from %s, sent %s UTC:\n\n%s\n\nLog table: %s\nQueue: %s\n"


def parse_messages(calls: DataFrame) -> DataFrame:
    """Extract ``message``, ``sender`` and ``subject`` from each ``send_message`` call.

    A payload with no top-level message falls back to ``body``. An object or JSON-encoded object
    supplies the message and sender, and plain text is used as the message. Duplicates are kept.
    """
    request = col("request")
    top_level_message = as_string(request["message"])
    send_calls = calls.filter(col("function_name") == "send_message")
    parsed = with_parsed_json(send_calls, "request", col("payload"))
    body_text = when(top_level_message.isNull(), request["body"].cast("string"))
    body = col("body")
    plain_text = as_string(request["body"])
    message = coalesce(
        top_level_message,
        as_string(body["message"]),
        when(body.isNull() & parse_json(plain_text, "variant").isNull(), plain_text),
        lit(DEFAULT_MESSAGE),
    )
    sender = coalesce(
        as_string(request["sender"]), as_string(body["sender"]), lit(DEFAULT_SENDER)
    )
    return with_parsed_json(parsed, "body", body_text).select(
        "call_id",
        "called_at",
        utc_text("called_at").alias("timestamp_utc"),
        message.alias("message"),
        sender.alias("sender"),
        format_string(SUBJECT_FORMAT, sender).alias("subject"),
    )


def queue_rejection_reason() -> Column:
    """Return the reason the queue rejects a message, or null if it is accepted."""
    return when(col("sender") == "", "empty sender")


def topic_rejection_reason() -> Column:
    """Return the reason the topic rejects a message, or null if it is accepted."""
    is_too_long = length("subject") > MAX_SUBJECT_LENGTH
    return first_matching_case(
        {"empty sender": col("sender") == "", "subject too long": is_too_long}
    )


def delivery_status(error: Column | str) -> Column:
    """Return SUCCESS if ``error`` is null, otherwise FAILED."""
    return when(isnull(error), "SUCCESS").otherwise("FAILED")


def to_log_items(messages: DataFrame) -> DataFrame:
    """Convert messages to log table items."""
    return messages.select(
        col("call_id").alias("id"),
        unix_seconds("called_at").alias("timestamp"),
        "timestamp_utc",
        "message",
        "sender",
        lit("PROCESSED").alias("status"),
    )


def to_queue_records(messages: DataFrame) -> DataFrame:
    """Convert messages to queue records."""
    return messages.select(
        col("call_id").alias("message_id"),
        col("timestamp_utc").alias("timestamp"),
        "sender",
        col("message").alias("content"),
    )


def notifications(messages: DataFrame) -> DataFrame:
    """Build notifications with delivery statuses from ``table_error`` and ``queue_error``."""
    statuses = delivery_status("table_error"), delivery_status("queue_error")
    body = format_string(
        _BODY_FORMAT, "call_id", "sender", "timestamp_utc", "message", *statuses
    )
    return messages.select("call_id", "subject", body.alias("body"))
