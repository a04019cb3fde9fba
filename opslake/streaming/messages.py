"""Fans messages out to three sinks that succeed or fail independently."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from opslake.execution import checkpoint, run_concurrently
from opslake.operators import messages
from opslake.operators.steps import format_error
from opslake.sinks.keyed import UpsertTable
from opslake.sinks.tables import DeduplicatedTable, Table
from opslake.streaming.job import StreamJob

OUTPUTS = ("table", "queue", "topic")

_LOGGER = logging.getLogger(__name__)


class MessageFanOut(StreamJob):
    """Sends each message to a log ``table``, a JSON ``queue`` and a notification ``topic``.

    ``outcomes`` has one row per message with the status and error of each sink, and a
    ``status_code`` of 200, or 207 if any of them failed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", ["id"])
        self.queue = Table(spark, f"{folder}/queue", file_format="json")
        self.topic = Table(spark, f"{folder}/topic")
        self.outcomes = DeduplicatedTable(
            spark, f"{folder}/outcomes", "call_id", time="called_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.parse_messages(stream)

    def process(self, df: DataFrame, batch: str) -> None:
        new_df = checkpoint(self.outcomes.unseen(df))
        queue_df = messages.to_queue_records(
            new_df.filter(messages.queue_rejection_reason().isNull())
        )
        table_error, queue_error = run_concurrently(
            self.spark,
            lambda: _try_write(
                lambda: self.table.merge(messages.to_log_items(new_df), batch)
            ),
            lambda: _try_write(lambda: self.queue.append(queue_df, batch)),
        )
        outcomes_df = new_df.withColumns(
            {
                "table_error": table_error,
                "queue_error": coalesce(messages.queue_rejection_reason(), queue_error),
            }
        )
        topic_df = messages.notifications(
            outcomes_df.filter(messages.topic_rejection_reason().isNull())
        )
        topic_error = _try_write(lambda: self.topic.append(topic_df, batch))
        outcomes_df = outcomes_df.withColumn(
            "topic_error", coalesce(messages.topic_rejection_reason(), topic_error)
        )

        statuses = {
            f"{name}_status": messages.delivery_status(f"{name}_error")
            for name in OUTPUTS
        }
        any_error = coalesce(*(f"{name}_error" for name in OUTPUTS))
        status_code = when(any_error.isNull(), 200).otherwise(207)
        self.outcomes.append(
            outcomes_df.withColumns({**statuses, "status_code": status_code}), batch
        )


def _try_write(write: Callable[[], object]) -> Column:
    """Run a sink write and return its error message as a literal column, or null on success."""
    try:
        write()
    except Exception as error:
        _LOGGER.exception("an output of the message fan-out failed")
        return lit(format_error(error))
    return lit(None).cast("string")
