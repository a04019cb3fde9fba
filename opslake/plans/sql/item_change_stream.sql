WITH RECURSIVE {{shared/item_states}}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n) AS sequence_no, write_id, written_at,
    CASE WHEN old_image IS NULL THEN 'INSERT' WHEN item IS NULL THEN 'REMOVE' ELSE 'MODIFY' END AS event_name,
    old_image, item AS new_image
FROM (SELECT *, lag(item) OVER (PARTITION BY user_id ORDER BY n) AS old_image FROM item_states)
WHERE old_image IS DISTINCT FROM item
