"""Join helpers that handle skewed join keys."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from opslake.execution import checkpoint_with
from opslake.functions.names import column_named, unique_column_name
from opslake.operators.skew import json_literal, key_hash, sample_hot_keys

MAX_BROADCAST_BYTES_SETTING = "spark.sql.autoBroadcastJoinThreshold"

_MAX_HASHED_PARTITION_BYTES = 32 << 20
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


class Lookup:
    """A checkpointed lookup table with few rows per join key and a measured size.

    If it fits within Spark's broadcast threshold it is broadcast, which avoids shuffling the fact
    side. Otherwise the fact side's hot keys are salted, and only the matching lookup rows are
    replicated.
    """

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        """Checkpoint ``rows`` and compute any aggregate ``metrics`` in the same pass."""
        self.rows, self.figures = checkpoint_with(
            rows, _bytes=F.sum(_estimate_row_bytes(rows)), **metrics
        )
        self.is_empty = self.figures["_bytes"] is None
        size_bytes = self.figures["_bytes"] or 0
        conf = rows.sparkSession.conf
        self.is_small = self.is_empty or size_bytes <= _parse_byte_size(
            conf.get(MAX_BROADCAST_BYTES_SETTING)
        )
        # A shuffle hash join avoids sorting the fact side, but holds a lookup partition in memory.
        # Always set a hint, because a checkpoint inherits a size estimate that may be too low.
        partition_bytes = size_bytes / int(conf.get("spark.sql.shuffle.partitions"))
        self._strategy = (
            "shuffle_hash"
            if partition_bytes <= _MAX_HASHED_PARTITION_BYTES
            else "merge"
        )

    def onto(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this lookup; ``how`` is inner, left, left_semi or left_anti."""
        keys = list(keys)
        if self.is_small:
            return facts.join(broadcast(self.rows), keys, how)
        return salted_join(facts, self.rows.hint(self._strategy), keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with the hot keys of ``facts`` salted, replicating only the matching ``lookup`` rows."""
    hot_keys = sample_hot_keys(facts, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    salt_column = unique_column_name(facts, "_salt")
    num_salts = _salt_count(keys, hot_keys)
    replicated = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    salted = facts.withColumn(salt_column, pmod(_deterministic_salt(facts), num_salts))
    return salted.join(replicated, [*keys, salt_column], how).drop(salt_column)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a lookup table with few rows per key."""
    return Lookup(lookup).onto(facts, keys, how)


def semi_join(rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``rows`` to the keys in ``filter_df``; a small key set avoids shuffling ``rows``."""
    return join_lookup(rows, filter_df.select(*keys).distinct(), keys, "left_semi")


def _parse_byte_size(value: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return sum(lengths, lit(16 + 8 * len(rows.columns)).cast("long"))


def _salt_count(keys: Sequence[str], hot_keys: dict[int, list]) -> Column:
    """Return the number of salts: the sample count for a hot key, and 1 for any other key."""
    counts = map_from_arrays(
        json_literal(json.dumps(list(hot_keys)), "array<bigint>"),
        json_literal(
            json.dumps([len(samples) for samples in hot_keys.values()]), "array<int>"
        ),
    )
    return when(key_hash(keys).isin(list(hot_keys)), counts[key_hash(keys)]).otherwise(
        1
    )


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that varies by partition even for duplicates, and is stable on task retry."""
    fixed_width_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return F.hash(spark_partition_id(), *map(column_named, fixed_width_columns))
