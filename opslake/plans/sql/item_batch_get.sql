WITH RECURSIVE {{shared/item_states}}, {{shared/calls}},
asked AS (
    SELECT DISTINCT call_id, element ->> '$' AS user_id
    FROM (SELECT call_id, unnest(json_extract(request, '$.keys[*]')) AS element
        FROM calls WHERE function_name = 'batch_get')
    WHERE json_type(element) = 'VARCHAR'
)
SELECT call_id, user_id, last_write_id IS NOT NULL AS found, email, account_status, created_at, expires_at, credit
FROM asked LEFT JOIN items USING (user_id)
