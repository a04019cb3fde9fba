WITH {{shared/object_events}}, {{shared/newest_uploads}}
SELECT event_id, object_key,
    CASE WHEN content IS NULL THEN 'copy_failed' ELSE 'copy_completed' END AS action,
    's3://source/' || object_key AS source_path,
    CASE WHEN content IS NOT NULL THEN 's3://destination/' || object_key END AS destination_path,
    octet_length(content) AS copied_bytes, md5(content) AS copied_md5,
    CASE WHEN file_id IS NULL THEN 'not_found' WHEN content IS NULL THEN 'unreadable' END AS error
FROM object_events LEFT JOIN newest_uploads USING (bucket, object_key)
WHERE is_creation AND bucket = 'source' AND object_key <> ''
