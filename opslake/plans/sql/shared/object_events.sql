object_events AS (
    SELECT DISTINCT event_id, event_type = 'Object Created' AS is_creation,
        detail.bucket.name AS bucket, detail.object.key AS object_key, detail.object.size AS size_bytes,
        detail.reason AS reason, coalesce(event_time, received_at) AS happened_at
    FROM storage_events
    WHERE event_source = 'aws.s3' AND event_type IN ('Object Created', 'Object Deleted')
)
