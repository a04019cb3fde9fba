"""Append-only audit log of job operations.

Entry IDs have the form ``<operation>-<time>-<eight hex digits>``. Random suffixes would likely
collide at around 65,000 entries per timestamp, so they come from distributed counters instead.
"""

from __future__ import annotations

import json
import logging
import secrets
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    format_string,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    right,
    row_number,
    spark_partition_id,
    substring,
    timestamp_micros,
    when,
)

from opslake.functions.payloads import to_json_object
from opslake.functions.times import format_iso_timestamp, to_epoch_seconds
from opslake.operators.joins import semi_join
from opslake.sinks.tables import Table
from opslake.sources.tables import SCHEMAS

_LOGGER = logging.getLogger(__name__)

_LANE_DIGITS, _COUNTER_DIGITS = 3, 5


class OperationLog:
    """A log table of ``entry_id``, ``epoch_seconds``, ``operation``, ``details`` and ``outcome``.

    Logging never fails the calling job: write errors are reported through Python's ``logging``,
    and the method returns False.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if nothing has been logged."""
        if self.table.exists():
            return self.table.read()
        return self.table.spark.createDataFrame([], SCHEMAS["operation_log"]).limit(0)

    def note(self, operation: str, batch: str = "", /, **details: object) -> bool:
        """Log one entry at the current time, once per ``batch``.

        An ``error`` in ``details`` marks the entry as failed.
        """
        entry = self.table.spark.range(1, numPartitions=1).select(
            lit(operation).alias("operation"),
            lit(json.dumps(details, default=str, separators=(",", ":"))).alias(
                "details"
            ),
            lit("error" if details.get("error") else "success").alias("outcome"),
        )
        return self._write(entry, _add_current_timestamp, batch)

    def record(self, operation: str, rows: DataFrame, batch: str = "") -> bool:
        """Log one entry per row at the current time, with the row as its JSON ``details``.

        A non-null ``error`` marks the entry as failed.
        """
        has_error = col("error").isNotNull() if "error" in rows.columns else lit(False)
        entries = rows.select(
            lit(operation).alias("operation"),
            to_json_object(*rows.columns).alias("details"),
            when(has_error, "error").otherwise("success").alias("outcome"),
        )
        return self._write(entries, _add_current_timestamp, batch)

    def append(self, entries: DataFrame, batch: str = "") -> bool:
        """Log rows of ``operation``, ``details`` and ``outcome`` using their ``at`` timestamps."""
        return self._write(entries, self._counted_on, batch)

    def _write(
        self,
        entries: DataFrame,
        add_id_columns: Callable[[DataFrame], DataFrame],
        batch: str = "",
    ) -> bool:
        entry_id = concat(_build_id_prefix(), "digits").alias("entry_id")
        epoch_seconds = to_epoch_seconds("at").alias("epoch_seconds")
        try:
            rows = add_id_columns(entries).select(
                entry_id, epoch_seconds, "operation", "details", "outcome"
            )
            self.table.append(rows, batch)
        except Exception:
            _LOGGER.exception(
                "could not write to the operation log %s", self.table.path
            )
            return False
        return True

    def _counted_on(self, entries: DataFrame) -> DataFrame:
        """Add ``digits``, an ID suffix that is unique per operation and timestamp.

        The leading digits are a hash that distributes entries with the same timestamp across
        buckets (``lane``). The rest are a per-bucket counter that resumes from the last logged value.
        """
        bucket_key = concat(
            _build_id_prefix(), substring(md5("details"), 1, _LANE_DIGITS)
        )
        entries = entries.withColumn("lane", bucket_key)
        counter = row_number().over(Window.partitionBy("lane").orderBy("details"))
        if self.table.exists():
            entries = entries.join(self._last_counters(entries), "lane", "left")
            counter = (counter + coalesce("last", lit(0))) % 16**_COUNTER_DIGITS
        hash_digits = right("lane", lit(_LANE_DIGITS))
        id_suffix = format_string(f"%s%0{_COUNTER_DIGITS}x", hash_digits, counter)
        return entries.withColumn("digits", id_suffix)

    def _last_counters(self, entries: DataFrame) -> DataFrame:
        counter = conv(right("entry_id", lit(_COUNTER_DIGITS)), 16, 10).try_cast("int")
        bucket_key = left("entry_id", length("entry_id") - _COUNTER_DIGITS)
        existing_counters = self.table.read().select(
            bucket_key.alias("lane"), counter.alias("last")
        )
        return (
            semi_join(existing_counters, entries, ["lane"])
            .groupBy("lane")
            .agg(F.max("last").alias("last"))
        )


def _add_current_timestamp(entries: DataFrame) -> DataFrame:
    """Add the ``at`` timestamp and the ``digits`` ID suffix without a shuffle.

    Each partition uses a different microsecond, so IDs cannot collide across partitions.
    """
    timestamp = timestamp_micros(lit(time.time_ns() // 1000) + spark_partition_id())
    counter = (monotonically_increasing_id() + secrets.randbits(32)) % (1 << 32)
    return entries.withColumns(
        {"at": timestamp, "digits": format_string("%08x", counter)}
    )


def _build_id_prefix() -> Column:
    return concat(
        "operation",
        lit("-"),
        format_iso_timestamp("at", zone="", micros=True),
        lit("-"),
    )
