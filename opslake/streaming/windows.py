"""Windowed metric aggregations that are finalized once the watermark passes the window's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, window

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.times import period_start, add_seconds
from opslake.operators.joins import join_lookup
from opslake.operators.metrics import SERIES_KEYS, drop_null_samples
from opslake.operators.shaping import route
from opslake.sinks.keyed import UpsertTable
from opslake.sinks.tables import Table
from opslake.streaming import state
from opslake.streaming.job import StreamJob

_WINDOW_KEY = [*SERIES_KEYS, "window_start"]
_AGGREGATIONS = {
    "samples": count,
    "value_sum": F.sum,
    "value_avg": avg,
    "value_max": F.max,
}


class MetricWindows(StreamJob):
    """Aggregates each series over tumbling windows of ``period_seconds``.

    A window is finalized once a sample ``max_lateness_seconds`` past its end has been seen. Spark
    drops any further samples for it. These are detected by the absence of an update for their
    window and written to ``late_samples``.
    """

    output_mode = "update"
    settings = state.ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_seconds: int = 300,
        max_lateness_seconds: int = 600,
    ):
        super().__init__(spark, folder)
        self.period_seconds = period_seconds
        self.max_lateness_seconds = max_lateness_seconds
        self.late_samples = Table(spark, f"{folder}/late_samples")
        self._totals = UpsertTable(spark, f"{folder}/totals", _WINDOW_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        samples_df = drop_null_samples(stream)
        updates_df = (
            samples_df.withWatermark(
                "measured_at", f"{self.max_lateness_seconds} seconds"
            )
            .groupBy(
                *SERIES_KEYS, window("measured_at", f"{self.period_seconds} seconds")
            )
            .agg(*_totals())
            .select(
                *SERIES_KEYS, col("window.start").alias("window_start"), *_AGGREGATIONS
            )
        )
        window_start = period_start("measured_at", self.period_seconds)
        windowed_samples_df = samples_df.withColumn("window_start", window_start)
        return updates_df.unionByName(windowed_samples_df, allowMissingColumns=True)

    def process(self, df: DataFrame, batch: str) -> None:
        updates_df, samples_df = route(checkpoint(df), isnotnull("samples"))
        late_df = join_lookup(
            samples_df.drop(*_AGGREGATIONS),
            updates_df.select(*_WINDOW_KEY),
            _WINDOW_KEY,
            "left_anti",
        )
        run_concurrently(
            self.spark,
            lambda: self._totals.merge(
                updates_df.select(*_WINDOW_KEY, *_AGGREGATIONS), batch
            ),
            lambda: self.late_samples.append(late_df, batch),
        )

    def windows(self) -> DataFrame:
        """Return all windows with their ``state``: open, closed, or a separate ``late`` row."""
        state_keys_df = state.read_state(self.spark, self.folder).select("key.*")
        open_df = state_keys_df.select(*SERIES_KEYS, "window.start", lit("open")).toDF(
            *_WINDOW_KEY, "state"
        )
        on_time_df = (
            self._totals.read()
            .join(open_df, _WINDOW_KEY, "left")
            .fillna({"state": "closed"})
        )
        late_df = (
            self.late_samples.read().groupBy(*_WINDOW_KEY).agg(*_totals(), lit("late"))
        )
        window_end = add_seconds("window_start", self.period_seconds).alias(
            "window_end"
        )
        return on_time_df.union(late_df).select(
            *_WINDOW_KEY, window_end, "state", *_AGGREGATIONS
        )


def _totals() -> list[Column]:
    return [
        agg_func("metric_value").alias(name) for name, agg_func in _AGGREGATIONS.items()
    ]
