WITH {{shared/changes_of_both_stores}}
SELECT bucket, object_key, happened_at AS deleted_at, happened_at + INTERVAL 168 HOURS AS purge_at,
    purge_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS restorable,
    max(happened_at) FILTER (is_creation) OVER (PARTITION BY bucket, object_key) AS last_created_at
FROM changes WHERE happened_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY NOT is_creation
    AND row_number() OVER (PARTITION BY bucket, object_key ORDER BY happened_at DESC, event_id DESC) = 1
