WITH {{shared/object_events}}
SELECT bucket, object_key, count(*) FILTER (is_creation) OVER w AS version_no, event_id, size_bytes,
    happened_at AS valid_from, lead(happened_at) OVER w AS valid_to,
    lead(if(is_creation, 'overwrite', 'delete')) OVER w AS ended_by,
    happened_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AS in_change_feed
FROM object_events WHERE bucket <> '' AND object_key <> ''
WINDOW w AS (PARTITION BY bucket, object_key ORDER BY happened_at, event_id)
QUALIFY is_creation
