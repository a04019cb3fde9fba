WITH {{shared/object_events}}, {{shared/current_objects}},
told AS (
    SELECT * FROM object_events JOIN (SELECT DISTINCT bucket, scan_date FROM current_objects) USING (bucket)
    WHERE object_key <> '' AND happened_at AT TIME ZONE 'UTC' <= scan_date + INTERVAL 2 HOURS
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY happened_at DESC, event_id DESC) = 1
)
SELECT bucket, object_key, event_id, told.size_bytes AS event_size, seen.size_bytes AS listed_size,
    CASE WHEN is_creation AND listed_size IS NULL THEN 'missing'
        WHEN NOT is_creation AND listed_size IS NOT NULL THEN 'lingering'
        WHEN is_creation AND event_size <> listed_size THEN 'size_differs' ELSE 'agrees' END AS finding
FROM told LEFT JOIN current_objects AS seen USING (bucket, object_key)
