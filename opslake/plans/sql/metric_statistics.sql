SELECT resource_name, metric_namespace, metric_name, period_seconds,
    to_timestamp(epoch_us(measured_at) // 1000000 // period_seconds * period_seconds) AS period_start,
    count(*) AS samples, sum(metric_value) AS value_sum, avg(metric_value) AS value_avg, max(metric_value) AS value_max
FROM (SELECT *, unnest([60, 300]) AS period_seconds FROM metric_points WHERE metric_value IS NOT NULL)
GROUP BY ALL
