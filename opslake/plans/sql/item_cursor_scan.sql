WITH RECURSIVE {{shared/item_states}}, {{shared/calls}},
scans AS (
    SELECT call_id,
        CASE WHEN json_type(request, '$.keys[0]') = 'VARCHAR' THEN request ->> '$.keys[0]' END AS after
    FROM calls WHERE function_name = 'batch_get' AND request IS NOT NULL
)
SELECT call_id, (row_number() OVER scan)::INT AS position, user_id, email, account_status, created_at,
    expires_at, credit,
    CASE WHEN count(*) OVER scan > 10 THEN nth_value(user_id, 10) OVER scan END AS next_cursor
FROM scans JOIN items ON after IS NULL OR user_id > after
WINDOW scan AS (
    PARTITION BY call_id ORDER BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY position <= 10
