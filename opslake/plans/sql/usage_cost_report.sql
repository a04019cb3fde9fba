WITH {{shared/requests}},
lines AS (SELECT DISTINCT * FROM log_lines),
reports AS (
    SELECT log_group, logged_at::DATE AS day,
        coalesce([split_part(field, ' ', 3)::DOUBLE FOR field IN string_split(message, chr(9))
            IF regexp_full_match(field, 'Billed Duration: [0-9]+ ms')][1], 0) AS billed_ms
    FROM lines WHERE starts_with(log_group, '/functions/') AND starts_with(message, 'REPORT RequestId:')
),
usage(meter, resource, usage_day, quantity, price) AS (
    SELECT 'invocations', log_group, day, count(*)::DOUBLE, 2e-7 FROM reports GROUP BY 2, 3
    UNION ALL
    SELECT 'compute', log_group, day, sum(billed_ms) / 2000, 1.66667e-5 FROM reports GROUP BY 2, 3
    UNION ALL
    SELECT 'log_ingest', log_group, logged_at::DATE, sum(strlen(message)) / 2 ** 30, 5e-1 FROM lines GROUP BY 2, 3
    UNION ALL
    SELECT 'api_requests', site, requested_at::DATE, count(*), 3.5e-6
    FROM requests WHERE starts_with(site, 'api-') GROUP BY 2, 3
    UNION ALL
    SELECT 'events', event_source, received_at::DATE, count(DISTINCT event_id), 1e-6 FROM storage_events GROUP BY 2, 3
    UNION ALL
    SELECT 'storage', bucket, scan_date, sum(size_bytes) / 2 ** 30 / day(last_day(scan_date)), 2.3e-2
    FROM (SELECT DISTINCT * FROM object_listings) GROUP BY 2, 3
)
SELECT meter, resource, usage_day, quantity, quantity * price AS cost_usd,
    sum(quantity * price) OVER (PARTITION BY meter, resource, last_day(usage_day) ORDER BY usage_day) AS month_to_date_usd
FROM usage
