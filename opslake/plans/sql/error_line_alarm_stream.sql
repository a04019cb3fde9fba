SELECT log_group, to_timestamp(epoch_us(logged_at) // 300000000 * 300) AS period_start,
    count(DISTINCT line_id) AS error_lines, if(error_lines > 5, 'ALARM', 'OK') AS alarm_state
FROM log_lines WHERE contains(message, '[ERROR]') GROUP BY 1, 2
