WITH points AS (SELECT * FROM metric_points WHERE received_at <= measured_at + INTERVAL 600 SECONDS),
{{shared/alarm_periods}},
every_period AS (
    SELECT rule_name, resource_name, period_seconds, unnest(generate_series(min(period_no), max(period_no))) AS period_no
    FROM alarm_periods GROUP BY rule_name, resource_name, period_seconds
)
SELECT rule_name, resource_name, to_timestamp(period_no * period_seconds) AS period_start,
    coalesce(alarm_state, 'OK') AS new_state
FROM every_period LEFT JOIN alarm_periods USING (rule_name, resource_name, period_seconds, period_no)
QUALIFY new_state <> lag(new_state, 1, 'OK') OVER (PARTITION BY rule_name, resource_name ORDER BY period_no)
