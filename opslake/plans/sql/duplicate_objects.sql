WITH {{shared/current_objects}}
SELECT trim(etag, '"') AS etag, size_bytes, count(*) AS copies, count(DISTINCT bucket) AS buckets,
    size_bytes * (count(*) - 1) AS spare_bytes,
    first(bucket ORDER BY last_modified NULLS LAST, bucket, object_key) AS keep_bucket,
    first(object_key ORDER BY last_modified NULLS LAST, bucket, object_key) AS keep_key
FROM current_objects WHERE trim(etag, '"') <> '' AND size_bytes > 0
GROUP BY 1, 2 HAVING count(*) > 1
