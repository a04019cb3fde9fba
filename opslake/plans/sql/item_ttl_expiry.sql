WITH RECURSIVE {{shared/item_states}}
SELECT user_id, expires_at, coalesce(expires_at <= 1743465600, false) AS expired,
    CASE WHEN NOT expired THEN expires_at - 1743465600 END AS seconds_left
FROM items
