WITH {{shared/calls}},
bodies AS (
    SELECT *, CASE WHEN json_type(request, '$.message') = 'VARCHAR' THEN request ->> 'message' END AS own,
        CASE WHEN own IS NULL THEN request ->> 'body' END AS body_text,
        CASE WHEN json_valid(body_text) THEN body_text END AS body
    FROM calls WHERE function_name = 'send_message'
)
SELECT call_id, strftime(called_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS timestamp_utc,
    coalesce(own, CASE WHEN body IS NULL THEN body_text
        WHEN json_type(body, '$.message') = 'VARCHAR' THEN body ->> 'message' END,
        'Messaggio di default da Lambda') AS message,
    CASE WHEN json_type(request, '$.sender') = 'VARCHAR' THEN request ->> 'sender'
        WHEN json_type(body, '$.sender') = 'VARCHAR' THEN body ->> 'sender' ELSE 'System' END AS sender,
    'Nuovo Messaggio da ' || sender || ' - AWS Lambda' AS subject,
    'SUCCESS' AS table_status,
    if(sender = '', 'FAILED', 'SUCCESS') AS queue_status,
    if(sender = '' OR length(subject) > 100, 'FAILED', 'SUCCESS') AS topic_status,
    if(topic_status = 'SUCCESS', 200, 207) AS status_code
FROM bodies
