WITH uploads AS (
    SELECT *, md5(content) AS etag,
        lag(md5(content) IGNORE NULLS) OVER (PARTITION BY object_key ORDER BY uploaded_at, file_id) AS earlier
    FROM stored_files WHERE bucket = 'site'
),
acted AS (
    SELECT *, CASE WHEN etag IS NULL THEN 'unreadable' WHEN earlier IS NULL THEN 'create'
        WHEN etag = earlier THEN 'unchanged' ELSE 'replace' END AS action
    FROM uploads
)
SELECT file_id, object_key, etag, action,
    file_id IN (SELECT arg_max(file_id, (uploaded_at, file_id)) FROM acted
        WHERE action IN ('create', 'replace') GROUP BY object_key) AS published
FROM acted
