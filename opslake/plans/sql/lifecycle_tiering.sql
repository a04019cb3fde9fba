WITH {{shared/current_objects}}
SELECT bucket, object_key, size_bytes,
    floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(last_modified)) / 86400e6)::INT AS age_days,
    CASE WHEN age_days > 365 THEN 'delete' WHEN age_days > 90 THEN 'archive'
        WHEN age_days > 30 THEN 'cool' ELSE 'hot' END AS tier
FROM current_objects
WHERE starts_with(object_key, 'logs/') AND coalesce(blob_type, 'BlockBlob') = 'BlockBlob'
