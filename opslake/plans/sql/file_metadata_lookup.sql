WITH {{shared/calls}},
named AS (
    SELECT call_id, request -> if(function_name = 'sftp_send', '$.s3_key', '$.excel_key') AS member
    FROM calls WHERE function_name IN ('sftp_send', 'excel_to_csv')
),
asked AS (SELECT call_id, member ->> '$' AS file_path FROM named WHERE json_type(member) = 'VARCHAR')
SELECT call_id, file_path, event_id IS NOT NULL AS found, file_size, event_type, event_time, event_id
FROM asked
LEFT JOIN (SELECT * FROM ({{event_metadata_upsert_stream}}) WHERE bucket = 'files') USING (file_path)
WHERE file_path <> ''
