WITH listed AS (SELECT DISTINCT * FROM object_listings),
steps AS (
    SELECT bucket, scan_date AS later, lag(scan_date) OVER (PARTITION BY bucket ORDER BY scan_date) AS earlier
    FROM (SELECT DISTINCT bucket, scan_date FROM listed) QUALIFY earlier IS NOT NULL
),
was AS (SELECT * FROM listed JOIN steps USING (bucket) WHERE scan_date = earlier),
now_is AS (SELECT * FROM listed JOIN steps USING (bucket) WHERE scan_date = later)
SELECT bucket, later AS scan_date, object_key, earlier AS previous_scan_date,
    CASE WHEN was.scan_date IS NULL THEN 'INSERT' WHEN now_is.scan_date IS NULL THEN 'REMOVE'
        WHEN was.size_bytes <> now_is.size_bytes OR was.last_modified <> now_is.last_modified
            OR trim(was.etag, '"') <> trim(now_is.etag, '"') THEN 'MODIFY' END AS change,
    was.size_bytes AS old_size, now_is.size_bytes AS new_size
FROM was FULL JOIN now_is USING (bucket, object_key, earlier, later)
WHERE change IS NOT NULL
