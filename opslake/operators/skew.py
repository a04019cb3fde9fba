"""Detects hot keys, which have too many rows for one task, from a bounded sample."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, xxhash64
from pyspark.sql.types import DataType

MAX_GROUP_ROWS_SETTING = "spark.opslake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 10_000

# A key that would fill a shuffle partition is sampled 16 times on average, and has a 1 in 10,000
# chance of going undetected.
_SAMPLES_PER_PARTITION = 16
_MIN_HOT_KEY_SAMPLES = 4
_MIN_DRAWS, _MAX_DRAWS = 256, 100_000


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies a key in the result of ``sample_hot_keys``."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], value_col: Column | None = None
) -> dict[int, list]:
    """Map the ``key_hash`` of each hot key to the ``value_col`` values of its sampled rows.

    A key's share of the sample estimates its share of the rows. Without keys, all rows form one
    group, which always counts as hot. Callers use the output only for partitioning, so query
    results never depend on the sample.
    """
    conf = df.sparkSession.conf
    max_group_rows = (
        int(conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
        if keys
        else 0
    )
    row_count = df.count()
    if row_count <= max_group_rows:
        return {}
    target_samples = _SAMPLES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(max(target_samples, _MIN_DRAWS), _MAX_DRAWS, row_count) / row_count
    sample = df.sample(fraction, seed=1).select(key_hash(keys), lit(value_col))
    samples_by_key = defaultdict(list)
    for key, value in sample.collect():
        samples_by_key[key].append(value)
    min_samples = max(_MIN_HOT_KEY_SAMPLES, max_group_rows * fraction) if keys else 1
    return {
        key: values
        for key, values in samples_by_key.items()
        if len(values) >= min_samples
    }


def json_literal(json_text: str, data_type: DataType | str) -> Column:
    """Build a large literal, sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json_text), data_type)
