SELECT file_id, 'BLOB_COPY' AS operation, string_split(object_key, '/')[-1] AS blob_name,
    'source' AS source_container, 'destination' AS destination_container,
    uploaded_at AS operation_time, 'SUCCESS' AS status, octet_length(content) AS copied_bytes,
    row_number() OVER (PARTITION BY blob_name ORDER BY uploaded_at DESC, file_id DESC) = 1 AS in_destination
FROM stored_files WHERE bucket = 'source' AND content IS NOT NULL
