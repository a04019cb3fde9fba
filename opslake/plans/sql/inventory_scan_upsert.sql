WITH {{shared/inventory}}
SELECT bucket, object_key AS file_key, scan_date, size_bytes,
    strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS last_modified,
    coalesce(trim(etag, '"'), '') AS etag
FROM inventory
