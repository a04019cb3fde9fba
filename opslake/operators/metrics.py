"""Metric statistics and baselines. Duplicate rows count as separate samples; nulls are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    stddev_samp,
    struct,
    when,
)

from opslake.functions.times import period_start, utc_hour
from opslake.operators.joins import join_lookup

SERIES_KEYS = ["resource_name", "metric_namespace", "metric_name"]
STATISTICS = {
    "samples": count,
    "value_sum": F.sum,
    "value_avg": avg,
    "value_max": F.max,
}


def drop_null_samples(points: DataFrame) -> DataFrame:
    """Drop samples with a null ``metric_value``."""
    return points.filter(col("metric_value").isNotNull())


def get_metric_samples(points: DataFrame, namespace: str, metric: str) -> DataFrame:
    """Return the non-null samples of one metric."""
    is_metric = (col("metric_namespace") == namespace) & (col("metric_name") == metric)
    return drop_null_samples(points).filter(is_metric)


def build_statistic_aggregates(value_col: str) -> list[Column]:
    """Build an aggregate expression over ``value_col`` for each entry in ``STATISTICS``."""
    return [agg_func(value_col).alias(name) for name, agg_func in STATISTICS.items()]


def compute_period_statistics(
    points: DataFrame, periods: Sequence[int] = (60, 300)
) -> DataFrame:
    """Compute count, sum, mean and max per series and period, for each period length in seconds."""
    start = period_start("measured_at", col("period_seconds")).alias("period_start")
    return (
        drop_null_samples(points)
        .withColumn("period_seconds", explode(lit(list(periods))))
        .groupBy(*SERIES_KEYS, "period_seconds", start)
        .agg(*build_statistic_aggregates("metric_value"))
    )


def compute_sliding_totals(
    samples: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Compute each resource's ``total`` over sliding windows, for batch or streaming input."""
    window = F.window("measured_at", window_duration, slide_duration)
    totals = samples.groupBy("resource_name", window).agg(
        F.sum("metric_value").alias("total")
    )
    return totals.select(
        "resource_name",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "total",
    )


def fit_baselines(points: DataFrame, min_hour_samples: int = 30) -> DataFrame:
    """Compute the mean and standard deviation per series and ``hour_of_day``.

    Hours with too few samples are omitted. The row with a null hour aggregates the whole series
    and is the fallback for those hours.
    """
    samples = drop_null_samples(points).withColumn(
        "hour_of_day", utc_hour("measured_at")
    )
    hourly_keys = [*SERIES_KEYS, "hour_of_day"]
    min_value = F.min("metric_value")
    max_value = F.max("metric_value")
    # The mean of equal values must be exact: at zero deviation, rounding error flags an anomaly.
    mean = when(min_value == max_value, min_value).otherwise(avg("metric_value"))
    baselines = samples.groupingSets([hourly_keys, SERIES_KEYS], *hourly_keys).agg(
        mean.alias("expected_value"),
        stddev_samp("metric_value").alias("deviation"),
        count("*").alias("training_samples"),
    )
    min_samples = when(col("hour_of_day").isNull(), 2).otherwise(min_hour_samples)
    return baselines.filter(col("training_samples") >= min_samples)


def count_anomalies(
    points: DataFrame, baselines: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Count anomalies per series and clock hour.

    A sample is anomalous if it is more than ``z_threshold`` standard deviations from its baseline.
    """
    hour = col("hour_of_day")
    covered_hours = when(hour.isNull(), sequence(lit(0), lit(23))).otherwise(
        array(hour)
    )
    baseline = max_by(struct("expected_value", "deviation"), hour.isNotNull())
    hourly_baselines = (
        baselines.withColumn("hour", explode(covered_hours))
        .groupBy(*SERIES_KEYS, "hour")
        .agg(baseline.alias("baseline"))
        .select(*SERIES_KEYS, "hour", "baseline.*")
    )
    samples = drop_null_samples(points).select(
        *SERIES_KEYS,
        "measured_at",
        "metric_value",
        utc_hour("measured_at").alias("hour"),
    )
    abs_residual = F.abs(col("metric_value") - col("expected_value"))
    is_anomaly = abs_residual > z_threshold * col("deviation")
    hour_start = period_start("measured_at", 3600).alias("hour_start")
    return (
        join_lookup(samples, hourly_baselines, [*SERIES_KEYS, "hour"], "left")
        .groupBy(*SERIES_KEYS, hour_start, "expected_value", "deviation")
        .agg(
            count("*").alias("samples"),
            F.sum(is_anomaly.cast("int")).alias("anomalies"),
        )
    )
