WITH points AS (
    SELECT *, hour(measured_at AT TIME ZONE 'UTC') AS hour_of_day,
        measured_at < TIMESTAMPTZ '2025-03-30 00:00:00+00' AS trains,
        CASE WHEN trains THEN metric_value END AS learned
    FROM metric_points WHERE metric_value IS NOT NULL
),
scored AS (
    SELECT *,
        CASE WHEN count(learned) OVER by_hour >= 30 THEN avg(learned) OVER by_hour
            WHEN count(learned) OVER whole >= 2 THEN avg(learned) OVER whole END AS expected_value,
        CASE WHEN count(learned) OVER by_hour >= 30 THEN stddev_samp(learned) OVER by_hour
            ELSE stddev_samp(learned) OVER whole END AS deviation
    FROM points
    WINDOW whole AS (PARTITION BY resource_name, metric_namespace, metric_name),
        by_hour AS (PARTITION BY resource_name, metric_namespace, metric_name, hour_of_day)
)
SELECT resource_name, metric_namespace, metric_name,
    to_timestamp(epoch_us(measured_at) // 3600000000 * 3600) AS hour_start, expected_value, deviation,
    count(*) AS samples, sum((abs(metric_value - expected_value) > 3 * deviation)::INT)::BIGINT AS anomalies
FROM scored WHERE NOT trains GROUP BY ALL
