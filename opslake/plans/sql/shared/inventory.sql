inventory AS (
    SELECT * FROM object_listings
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY scan_date DESC) = 1
)
