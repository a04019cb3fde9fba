WITH entries AS (
    SELECT 'messages' AS queue_name, called_at AS entered_at,
        called_at >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AS stays
    FROM (SELECT DISTINCT * FROM function_calls) WHERE function_name = 'send_message'
    UNION ALL
    SELECT 'dead_letters', received_at, received_at >= TIMESTAMPTZ '2025-03-18 00:00:00+00'
    FROM (SELECT DISTINCT * FROM storage_events) WHERE event_source = 'aws.s3' AND failed_attempts >= 3
)
SELECT queue_name, (entered_at AT TIME ZONE 'UTC')::DATE AS entered_on, count(*) FILTER (stays) AS retained,
    count(*) FILTER (NOT stays) AS expired, min(entered_at) FILTER (stays) AS oldest_retained_at
FROM entries WHERE entered_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY ALL
