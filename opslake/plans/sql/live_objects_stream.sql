WITH {{shared/changes_of_both_stores}}
SELECT bucket, object_key, event_id, happened_at AS created_at
FROM changes
QUALIFY is_creation
    AND row_number() OVER (PARTITION BY bucket, object_key ORDER BY happened_at DESC, event_id DESC) = 1
