WITH {{shared/calls}}, {{shared/current_objects}},
listings AS (
    SELECT call_id, request ->> 'bucket' AS bucket,
        CASE WHEN json_type(request, '$.path') = 'VARCHAR'
            THEN url_decode(replace(request ->> 'path', '+', ' ')) ELSE '' END AS decoded,
        CASE WHEN decoded = '' OR decoded LIKE '%/' THEN decoded ELSE decoded || '/' END AS prefix
    FROM calls WHERE function_name = 'list_objects' AND json_type(request, '$.bucket') = 'VARCHAR'
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY object_key)::INT AS position,
    bucket, prefix, object_key, size_bytes, last_modified,
    coalesce(storage_class, 'STANDARD') AS storage_class,
    least(count(*) OVER (PARTITION BY call_id), 100)::INT AS object_count
FROM listings JOIN current_objects USING (bucket)
WHERE starts_with(object_key, prefix)
QUALIFY position <= 100
