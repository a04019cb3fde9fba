WITH breaches AS (
    SELECT resource_name, epoch_us(measured_at) // 300000000 AS period_no, sum(metric_value) AS total
    FROM metric_points WHERE metric_namespace = 'function' AND metric_name = 'Errors'
    GROUP BY 1, 2 HAVING total > 5
),
episodes AS (
    SELECT resource_name, to_timestamp(min(period_no) * 300) AS episode_start,
        to_timestamp(max(period_no) * 300 + 300) AS episode_end, max(total) AS peak_errors
    FROM (SELECT *, period_no - row_number() OVER (PARTITION BY resource_name ORDER BY period_no) AS run FROM breaches)
    GROUP BY resource_name, run
)
SELECT episodes.*, count(DISTINCT line_id) AS error_lines, first(message ORDER BY logged_at, line_id) AS first_message
FROM episodes LEFT JOIN (SELECT * FROM log_lines WHERE contains(message, '[ERROR]'))
    ON log_group = '/functions/' || resource_name AND logged_at >= episode_start AND logged_at < episode_end
GROUP BY ALL
