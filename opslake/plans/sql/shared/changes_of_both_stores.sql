{{shared/object_events}},
changes AS (
    SELECT * FROM (
        SELECT event_id, is_creation, bucket, object_key, happened_at FROM object_events
        UNION
        SELECT event_id, event_type = 'Microsoft.Storage.BlobCreated',
            regexp_extract(subject, '(?s)^/blobServices/default/containers/([^/]+)/blobs/(.+)', 1),
            regexp_extract(subject, '(?s)^/blobServices/default/containers/([^/]+)/blobs/(.+)', 2),
            coalesce(event_time, received_at)
        FROM storage_events
        WHERE event_type IN ('Microsoft.Storage.BlobCreated', 'Microsoft.Storage.BlobDeleted')
    )
    WHERE bucket <> '' AND object_key <> ''
)
