WITH RECURSIVE {{shared/item_states}},
images AS (
    SELECT user_id,
        last(item ORDER BY n) FILTER (written_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00') AS old_image,
        last(item ORDER BY n) FILTER (written_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS new_image
    FROM item_states GROUP BY user_id
)
SELECT user_id,
    CASE WHEN old_image IS NULL THEN 'INSERT' WHEN new_image IS NULL THEN 'REMOVE' ELSE 'MODIFY' END AS event_name,
    old_image, new_image
FROM images WHERE old_image IS DISTINCT FROM new_image
