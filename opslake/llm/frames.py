"""Shared DataFrame helpers for corpus operators: temporary tables, text keys and block counts."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from opslake import storage
from opslake.session import temporarily

TEXT_KEY = ["text_hash", "text_bytes"]

# Shuffle files are never reread once a result is materialized, so let Spark delete them eagerly.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def freeing_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job`` to run with ``SHUFFLE_CLEANUP_CONF``. Its first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with temporarily(spark, SHUFFLE_CLEANUP_CONF):
            return job(spark, *args, **kwargs)

    return wrapper


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in shared storage and read it back.

    The table survives executor loss and, unlike a checkpoint, is columnar and has accurate size
    statistics.
    """
    spark = df.sparkSession
    path = storage.make_unique_path(spark, "corpus")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def text_key() -> list[Column]:
    """Build the ``TEXT_KEY`` columns, which replace the text in shuffles. Null counts as empty."""
    text = coalesce("text", lit(""))
    return [xxhash64(text).alias("text_hash"), octet_length(text).alias("text_bytes")]


def block_count(total: float | None, block_size: int) -> int:
    """Return the number of blocks of ``block_size`` needed for ``total`` items (at least one)."""
    return max(1, math.ceil((total or 0) / block_size))


def hash_block_id(num_blocks: int | Column, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed block id in ``[0, num_blocks)``."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: int | Column) -> Column:
    """Replicate each row once per block id that ``hash_block_id`` can return."""
    return explode(sequence(lit(0), (lit(num_blocks) - 1).cast("int")))
