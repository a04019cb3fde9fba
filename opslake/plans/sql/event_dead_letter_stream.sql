WITH judged AS (
    SELECT DISTINCT event_id, event_source,
        coalesce(floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6), 0)::BIGINT AS age_seconds,
        CASE WHEN age_seconds > if(event_source = 'azure.storage', 86400, 3600) THEN 'expired'
            WHEN failed_attempts >= if(event_source = 'azure.storage', 30, 3) THEN 'exhausted' END AS reason
    FROM storage_events
)
SELECT event_id, event_source, age_seconds, if(reason IS NULL, 'delivered', 'dead_letter') AS route, reason
FROM judged
