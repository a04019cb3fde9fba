"""Shared settings and helpers for jobs that use Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnull, lit

# RocksDB stores state on the executors' disks and checkpoints it incrementally with a changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_lossless_watermark(
    stream: DataFrame, time_col: str, delay_seconds: int
) -> DataFrame:
    """Add a watermark that drives timers without dropping late rows.

    A copy of each row advances the watermark, while the original continues with a null event time.
    """
    duplicated_df = stream.withColumn("_clock", explode(array(lit(None), time_col)))
    return duplicated_df.withWatermark("_clock", f"{delay_seconds} seconds").filter(
        isnull("_clock")
    )


def read_state(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read the state ``key`` and ``value`` for the job in ``folder``, as of its latest batch."""
    return spark.read.load(f"{folder}/checkpoint", "statestore", **options)
