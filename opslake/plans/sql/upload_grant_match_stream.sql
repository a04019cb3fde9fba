WITH {{shared/calls}}, {{shared/object_events}},
permits AS (
    SELECT call_id, called_at, regexp_replace(request ->> 'filename', '^\s+|\s+$', '', 'g') AS filename,
        CASE coalesce(json_type(request, '$.expires_in'), 'absent') WHEN 'absent' THEN 3600
            WHEN 'UBIGINT' THEN try_cast(request ->> 'expires_in' AS INT) END AS lifetime
    FROM calls WHERE function_name = 'presigned_url' AND json_type(request, '$.filename') = 'VARCHAR'
)
SELECT call_id, filename, called_at + to_seconds(lifetime) AS expires_at,
    count(event_id) AS uploads, min(happened_at) AS first_upload_at
FROM permits LEFT JOIN (SELECT * FROM object_events WHERE is_creation AND bucket = 'files')
    ON object_key = filename AND happened_at BETWEEN called_at AND called_at + to_seconds(lifetime)
WHERE lifetime BETWEEN 1 AND 604800
GROUP BY ALL
