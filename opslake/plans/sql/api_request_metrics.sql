WITH {{shared/requests}},
periods AS (
    SELECT site, to_timestamp(epoch_us(requested_at) // 300000000 * 300) AS period_start, count(*) AS requests,
        count(*) FILTER (regexp_full_match(status_code, '4\d\d')) AS client_errors,
        count(*) FILTER (regexp_full_match(status_code, '5\d\d')) AS server_errors,
        avg(duration_ms) AS avg_latency_ms, max(duration_ms) AS max_latency_ms
    FROM requests GROUP BY 1, 2
)
SELECT p.*, p.client_errors > 10 AS client_alarm, p.server_errors > 5 AS server_alarm,
    coalesce(p.avg_latency_ms > 5000 AND earlier.avg_latency_ms > 5000, false) AS latency_alarm
FROM periods AS p LEFT JOIN periods AS earlier
    ON earlier.site = p.site AND earlier.period_start = p.period_start - INTERVAL 300 SECONDS
