SELECT bucket, scan_date, count(*) AS files_processed, sum(size_bytes)::BIGINT AS total_size,
    count(*) FILTER (scan_date = last_seen) AS entries_left
FROM (SELECT DISTINCT *, max(scan_date) OVER (PARTITION BY bucket, object_key) AS last_seen FROM object_listings)
GROUP BY bucket, scan_date
