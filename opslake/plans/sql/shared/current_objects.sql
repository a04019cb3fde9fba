current_objects AS (
    SELECT DISTINCT * FROM object_listings
    QUALIFY scan_date = max(scan_date) OVER (PARTITION BY bucket)
)
