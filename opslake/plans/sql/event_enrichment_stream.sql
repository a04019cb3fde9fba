WITH {{shared/object_events}}, {{shared/current_objects}}
SELECT event_id, bucket, object_key, coalesce(e.size_bytes, 0) AS size_bytes, happened_at AS event_time,
    scan_date IS NOT NULL AS found, content_type, o.size_bytes AS content_length, last_modified, etag, tags
FROM object_events AS e LEFT JOIN current_objects AS o USING (bucket, object_key)
WHERE is_creation
