WITH points AS (SELECT * FROM metric_points), {{shared/alarm_periods}}
SELECT rule_name, resource_name, to_timestamp(period_no * period_seconds) AS period_start,
    statistic_value, breaching, alarm_state
FROM alarm_periods
