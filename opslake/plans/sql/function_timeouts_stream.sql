WITH invocations AS (
    SELECT log_group[12:] AS function_name,
        regexp_extract(message, '^(?:START|END|REPORT) RequestId: ([^ \t]+)', 1) AS request_id,
        min(logged_at) FILTER (starts_with(message, 'START')) AS started_at,
        min(logged_at) FILTER (NOT starts_with(message, 'START')) AS ended_at
    FROM log_lines WHERE starts_with(log_group, '/functions/') GROUP BY ALL
)
SELECT *, CASE
    WHEN started_at IS NULL THEN 'no_start'
    WHEN ended_at <= started_at + INTERVAL 300 SECONDS THEN 'finished'
    WHEN coalesce(ended_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') > started_at + INTERVAL 300 SECONDS THEN 'timed_out'
    ELSE 'running' END AS outcome
FROM invocations WHERE request_id <> ''
