WITH RECURSIVE settings(setting, max_events, max_bytes) AS (
    VALUES ('default', 1, 65536), ('packed', 10, 4096)
),
queue AS MATERIALIZED (
    SELECT rule_name, event_id, strlen(concat(subject, event_data)) AS event_bytes,
        row_number() OVER (PARTITION BY rule_name ORDER BY received_at, event_id) AS n
    FROM ({{blob_subscription_filter}})
    JOIN (SELECT DISTINCT event_id, received_at, event_data FROM storage_events) USING (event_id)
),
walk(setting, rule_name, n, delivery_no, position, filled) AS (
    SELECT setting, rule_name, n, 1::BIGINT, 1, event_bytes FROM settings, queue WHERE n = 1
    UNION ALL
    SELECT setting, rule_name, n, delivery_no + (NOT fits)::INT, if(fits, position, 0) + 1,
        if(fits, filled, 0) + event_bytes
    FROM (
        SELECT setting, queue.*, delivery_no, position, filled,
            position < max_events AND filled + event_bytes <= max_bytes AS fits
        FROM walk JOIN settings USING (setting)
        JOIN queue ON queue.rule_name = walk.rule_name AND queue.n = walk.n + 1
    )
)
SELECT setting, rule_name, event_id, event_bytes, delivery_no, position,
    max(position) OVER delivery AS delivery_events, max(filled) OVER delivery AS delivery_bytes
FROM walk JOIN queue USING (rule_name, n)
WINDOW delivery AS (PARTITION BY setting, rule_name, delivery_no)
