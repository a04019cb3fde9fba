WITH sizes AS (
    SELECT bucket, scan_date - DATE '2025-03-01' AS day_no, sum(size_bytes)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM object_listings) GROUP BY ALL
)
SELECT bucket, count(*) AS scans, arg_max(total, day_no) AS latest_bytes,
    CASE WHEN scans > 1 THEN covar_pop(total, day_no) / var_pop(day_no) END AS bytes_per_day,
    avg(total) + bytes_per_day * (DATE '2025-04-30' - DATE '2025-03-01' - avg(day_no)) AS forecast_bytes
FROM sizes GROUP BY bucket
