SELECT log_group, retention_days, count(*) FILTER (stays) AS kept_lines, count(*) FILTER (NOT stays) AS purged_lines,
    sum(if(stays, 0, strlen(message)))::BIGINT AS purged_bytes, min(logged_at) FILTER (stays) AS oldest_kept_at
FROM (
    SELECT DISTINCT *, if(starts_with(log_group, '/traces/'), 30, 7) AS retention_days,
        logged_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - to_hours(24 * retention_days) AS stays
    FROM log_lines
)
GROUP BY ALL
