WITH {{shared/calls}}, {{shared/current_objects}},
listings AS (
    SELECT request ->> 'bucket' AS bucket,
        CASE WHEN json_type(request, '$.path') = 'VARCHAR' THEN url_decode(request ->> 'path') ELSE '' END AS decoded,
        CASE WHEN decoded = '' OR decoded LIKE '%/' THEN decoded ELSE decoded || '/' END AS prefix
    FROM calls WHERE function_name = 'list_blobs' AND json_type(request, '$.bucket') = 'VARCHAR'
)
SELECT bucket, prefix, object_key AS blob_name, size_bytes, last_modified, content_type,
    coalesce(blob_type, 'BlockBlob') AS blob_type, count(*) OVER (PARTITION BY bucket, prefix) AS blob_count
FROM (SELECT DISTINCT bucket, prefix FROM listings) JOIN current_objects USING (bucket)
WHERE starts_with(object_key, prefix)
