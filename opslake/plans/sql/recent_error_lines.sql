SELECT log_group, row_number() OVER (PARTITION BY log_group ORDER BY logged_at DESC, line_id DESC)::INT AS position,
    line_id, logged_at, message
FROM (SELECT DISTINCT * FROM log_lines)
WHERE contains(message, 'ERROR')
    AND logged_at BETWEEN TIMESTAMPTZ '2025-03-31 23:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY position <= 20
