WITH RECURSIVE {{shared/item_states}}
SELECT 'EmailIndex' AS index_name, user_id, email AS hash_key,
    row_number() OVER (PARTITION BY email ORDER BY user_id) AS position,
    email, account_status, created_at, expires_at, credit
FROM items WHERE email IS NOT NULL
UNION ALL
SELECT 'StatusCreatedIndex', user_id, account_status,
    row_number() OVER (PARTITION BY account_status ORDER BY created_at, user_id),
    email, account_status, created_at, NULL, NULL
FROM items WHERE account_status IS NOT NULL AND created_at IS NOT NULL
