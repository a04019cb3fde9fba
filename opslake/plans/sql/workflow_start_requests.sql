WITH shaped AS (
    SELECT DISTINCT event_id, if(detail.object IS NULL, 'audit', 'object') AS event_shape,
        if(event_shape = 'object', detail.bucket.name, detail.request_parameters.bucket_name) AS bucket,
        if(event_shape = 'object', detail.object.key, detail.request_parameters.key) AS object_key
    FROM storage_events WHERE event_source = 'aws.s3' AND event_type IN ('Object Created', 'API Call')
)
SELECT event_id, event_shape, object_key, string_split(object_key, '/')[-1] AS file_name
FROM shaped WHERE bucket = 'etl' AND starts_with(object_key, 'INPUT/excel') AND ends_with(object_key, '.xlsx')
