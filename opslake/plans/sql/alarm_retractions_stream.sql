WITH samples AS (
    SELECT r.* EXCLUDE (resource_name), p.resource_name, metric_value,
        epoch_us(measured_at) // (1000000::BIGINT * period_seconds) AS period_no,
        received_at > min(received_at) OVER (
            PARTITION BY rule_name, p.resource_name ORDER BY period_no
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_late
    FROM metric_points AS p JOIN alarm_rules AS r USING (metric_namespace, metric_name)
    WHERE metric_value IS NOT NULL AND coalesce(r.resource_name, p.resource_name) = p.resource_name
),
periods AS (
    SELECT with_late, rule_name, resource_name, period_seconds, evaluation_periods, period_no,
        CASE statistic WHEN 'Sum' THEN sum(metric_value) WHEN 'Average' THEN avg(metric_value)
            ELSE max(metric_value) END AS figure,
        if(comparison = 'LessThanThreshold', figure < threshold, figure > threshold) AS breaches
    FROM samples, (VALUES (false), (true)) AS views(with_late)
    WHERE with_late OR is_late IS NOT TRUE
    GROUP BY 1, 2, 3, 4, 5, 6, statistic, comparison, threshold
),
states AS (
    SELECT with_late, rule_name, resource_name, to_timestamp(period_no * period_seconds) AS period_start,
        if(period_no - max(period_no) FILTER (breaches IS NOT TRUE) OVER (
            PARTITION BY with_late, rule_name, resource_name ORDER BY period_no) >= evaluation_periods,
            'ALARM', 'OK') AS new_state
    FROM (
        SELECT with_late, rule_name, resource_name, period_seconds, evaluation_periods,
            unnest(generate_series(min(period_no) - 1, max(period_no))) AS period_no
        FROM periods GROUP BY 1, 2, 3, 4, 5
    ) NATURAL LEFT JOIN periods
),
changes AS (
    SELECT * FROM states
    QUALIFY new_state <> lag(new_state) OVER (PARTITION BY with_late, rule_name, resource_name ORDER BY period_start)
)
SELECT rule_name, resource_name, period_start, new_state,
    CASE WHEN count(*) = 2 THEN 'confirmed' WHEN bool_or(with_late) THEN 'missed' ELSE 'withdrawn' END AS status
FROM changes GROUP BY 1, 2, 3, 4
