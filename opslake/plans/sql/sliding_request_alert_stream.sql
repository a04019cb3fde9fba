SELECT resource_name, to_timestamp((epoch_us(measured_at) // 300000000 - steps_back) * 300) AS window_start,
    window_start + INTERVAL 900 SECONDS AS window_end, sum(metric_value) AS total_requests,
    total_requests > 10000 AS alert
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM metric_points)
WHERE metric_namespace = 'document_store' AND metric_name = 'MongoRequestsCount' AND metric_value IS NOT NULL
GROUP BY 1, 2
