WITH points AS (SELECT * FROM metric_points WHERE metric_value IS NOT NULL),
windowed AS (
    SELECT *, to_timestamp(epoch_us(measured_at) // 300000000 * 300) AS window_start,
        window_start + INTERVAL 300 SECONDS AS window_end
    FROM points
)
SELECT resource_name, metric_namespace, metric_name, window_start, window_end,
    if(window_end <= (SELECT max(measured_at) FROM points) - INTERVAL 600 SECONDS, 'closed', 'open') AS state,
    count(*) AS samples, sum(metric_value) AS value_sum, avg(metric_value) AS value_avg,
    max(metric_value) AS value_max
FROM windowed GROUP BY 1, 2, 3, 4, 5
