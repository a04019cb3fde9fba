WITH RECURSIVE {{shared/item_states}}
SELECT user_id, email, account_status, created_at,
    row_number() OVER (PARTITION BY account_status ORDER BY created_at DESC, user_id DESC)::INT AS position
FROM items WHERE account_status IS NOT NULL AND created_at IS NOT NULL
QUALIFY position <= 20
