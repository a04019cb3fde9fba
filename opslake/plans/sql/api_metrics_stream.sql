WITH {{shared/requests}}
SELECT site, date_trunc('minute', requested_at) AS period_start, count(*) AS requests,
    count(*) FILTER (regexp_full_match(status_code, '5\d\d')) AS server_errors,
    coalesce(sum(response_bytes), 0)::BIGINT AS response_bytes, max(duration_ms) AS max_latency_ms
FROM requests WHERE received_at <= requested_at + INTERVAL 600 SECONDS GROUP BY 1, 2
