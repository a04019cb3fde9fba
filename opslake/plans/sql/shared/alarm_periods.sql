periods AS (
    SELECT rule_name, p.resource_name, period_seconds, evaluation_periods,
        epoch_us(measured_at) // 1000000 // period_seconds AS period_no,
        CASE statistic WHEN 'Sum' THEN sum(metric_value) WHEN 'Average' THEN avg(metric_value)
            ELSE max(metric_value) END AS statistic_value,
        CASE comparison WHEN 'LessThanThreshold' THEN statistic_value < threshold
            ELSE statistic_value > threshold END AS breaching
    FROM points AS p JOIN alarm_rules AS r USING (metric_namespace, metric_name)
    WHERE metric_value IS NOT NULL AND coalesce(r.resource_name = p.resource_name, true)
    GROUP BY 1, 2, 3, 4, 5, statistic, comparison, threshold
),
alarm_periods AS (
    SELECT *, CASE WHEN evaluation_periods = count(*) FILTER (breaching) OVER (
            PARTITION BY rule_name, resource_name ORDER BY period_no
            RANGE BETWEEN evaluation_periods - 1 PRECEDING AND CURRENT ROW)
        THEN 'ALARM' ELSE 'OK' END AS alarm_state
    FROM periods
)
