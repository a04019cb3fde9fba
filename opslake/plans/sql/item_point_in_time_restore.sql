WITH RECURSIVE {{shared/item_states}},
both_tables AS (
    SELECT user_id, last(item ORDER BY n) AS present,
        last(item ORDER BY n) FILTER (written_at <= TIMESTAMPTZ '2025-03-28 12:00:00+00') AS restored
    FROM item_states GROUP BY user_id
)
SELECT user_id, CASE WHEN present IS NULL THEN 'brought_back' WHEN restored IS NULL THEN 'dropped'
    WHEN present IS DISTINCT FROM restored THEN 'reverted' ELSE 'same' END AS difference, restored.*
FROM both_tables WHERE present IS NOT NULL OR restored IS NOT NULL
