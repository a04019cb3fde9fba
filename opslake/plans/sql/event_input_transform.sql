SELECT DISTINCT event_id, json_object(
    'bucket', detail.bucket.name, 'key', detail.object.key, 'size', detail.object.size,
    'time', strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'))::VARCHAR AS payload
FROM storage_events WHERE event_source = 'aws.s3' AND event_type = 'Object Created'
