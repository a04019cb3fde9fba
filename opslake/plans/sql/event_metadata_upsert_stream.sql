WITH {{shared/object_events}}
SELECT bucket, object_key AS file_path, string_split(object_key, '/')[-1] AS file_name,
    coalesce(size_bytes, 0) AS file_size, coalesce(reason, 'ObjectCreated') AS event_type,
    happened_at AS event_time, event_id
FROM object_events WHERE bucket <> '' AND object_key <> ''
QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY happened_at DESC, event_id DESC) = 1
