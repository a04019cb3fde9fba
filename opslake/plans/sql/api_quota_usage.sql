WITH {{shared/requests}}
SELECT api_key_id, (requested_at AT TIME ZONE 'UTC')::DATE AS usage_date, count(*) AS used,
    greatest(10000 - used, 0) AS remaining, used > 10000 AS over_quota,
    list(requested_at ORDER BY requested_at)[10001] AS first_refused_at,
    (sum(count(*)) OVER (PARTITION BY api_key_id ORDER BY usage_date
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS used_last_7_days
FROM requests WHERE api_key_id IS NOT NULL GROUP BY 1, 2
