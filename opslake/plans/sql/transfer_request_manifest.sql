WITH {{shared/calls}}, {{shared/newest_uploads}},
asked AS (
    SELECT call_id, request, request ->> 's3_key' AS s3_key,
        list_filter(['s3_key', 'sftp_host', 'sftp_username', 'sftp_remote_path'], lambda f:
            json_type(request, '$.' || f) IS DISTINCT FROM 'VARCHAR'
            OR json_extract_string(request, '$.' || f) = '') AS missing_fields,
        CASE WHEN json_type(request, '$.sftp_port') IS NULL THEN 22
            WHEN regexp_full_match(json_extract(request, '$.sftp_port')::VARCHAR, '-?\d+|"\d+"')
            THEN try_cast(request ->> 'sftp_port' AS INT) END AS sftp_port
    FROM calls WHERE function_name = 'sftp_send'
),
checked AS (
    SELECT *, CASE WHEN sftp_port IS NULL THEN 'bad_port' WHEN len(missing_fields) > 0 THEN 'missing_fields'
        WHEN content IS NULL THEN 'not_found' ELSE 'ready' END AS outcome
    FROM asked LEFT JOIN newest_uploads ON bucket = 'files' AND object_key = s3_key
)
SELECT call_id, outcome, missing_fields, s3_key, request ->> 'sftp_host' AS sftp_host, sftp_port,
    request ->> 'sftp_remote_path' AS sftp_remote_path, octet_length(content) AS file_size,
    (request ->> 'sftp_host_key') IS NOT NULL AS host_key_given
FROM checked WHERE outcome = 'ready'
UNION ALL BY NAME SELECT call_id, outcome, missing_fields FROM checked WHERE outcome <> 'ready'
