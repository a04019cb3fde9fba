WITH RECURSIVE {{shared/item_states}}
SELECT user_id, concat(
    '{"Item":{"user_id":{"S":' || to_json(user_id) || '}',
    ',"email":{"S":' || to_json(item.email) || '}',
    ',"account_status":{"S":' || to_json(item.account_status) || '}',
    ',"created_at":{"N":"' || item.created_at || '"}',
    ',"expires_at":{"N":"' || item.expires_at || '"}',
    ',"credit":{"N":"' || rtrim(rtrim(item.credit::VARCHAR, '0'), '.') || '"}',
    '}}') AS item_json
FROM item_states WHERE written_at <= TIMESTAMPTZ '2025-03-25 00:00:00+00'
QUALIFY n = max(n) OVER (PARTITION BY user_id) AND item IS NOT NULL
