WITH {{shared/inventory}}
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY scan_date DESC, object_key)::INT AS position,
    object_key, scan_date, size_bytes
FROM inventory WHERE scan_date BETWEEN DATE '2025-03-25' AND DATE '2025-03-31'
QUALIFY position <= 50
