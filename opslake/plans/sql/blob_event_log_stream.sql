SELECT event_id, event_type, subject,
    coalesce(
        CASE WHEN json_type(parsed, '$.url') = 'VARCHAR' THEN nullif(parsed ->> '$.url', '') END,
        CASE WHEN json_type(parsed, '$.data.url') = 'VARCHAR' THEN nullif(parsed ->> '$.data.url', '') END
    ) AS blob_url,
    left(coalesce(event_data, '{}'), 2048) AS data_excerpt
FROM (SELECT DISTINCT *, CASE WHEN json_valid(event_data) THEN event_data END AS parsed FROM storage_events)
WHERE event_type = 'Microsoft.Storage.BlobCreated'
