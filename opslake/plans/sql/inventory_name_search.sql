WITH {{shared/calls}}, {{shared/inventory}}, {{shared/searches}}
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY object_key, bucket)::INT AS position,
    search_name, bucket, object_key, scan_date, size_bytes
FROM searches JOIN inventory ON contains(lower(object_key), search_name)
WHERE search_name <> ''
QUALIFY position <= wanted
