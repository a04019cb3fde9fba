statements AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY written_at, write_id) AS n,
        struct_pack(email, account_status, created_at, expires_at, credit) AS given
    FROM (SELECT DISTINCT * FROM item_writes)
),
-- One step per statement: the item after it, from the item before it.
item_states AS (
    SELECT user_id, n, write_id, written_at,
        CASE WHEN verb IN ('PUT', 'INSERT') THEN given END AS item, write_id AS last_write_id
    FROM statements WHERE n = 1
    UNION ALL
    SELECT s.user_id, s.n, s.write_id, s.written_at,
        CASE
            WHEN verb = 'PUT' OR (verb = 'INSERT' AND item IS NULL) THEN given
            WHEN verb = 'INSERT' THEN item
            WHEN verb = 'UPDATE' AND item IS NOT NULL THEN struct_pack(
                email := coalesce(s.email, item.email),
                account_status := coalesce(s.account_status, item.account_status),
                created_at := coalesce(s.created_at, item.created_at),
                expires_at := coalesce(s.expires_at, item.expires_at),
                credit := coalesce(s.credit, item.credit))
        END,
        CASE WHEN verb = 'INSERT' AND item IS NOT NULL THEN last_write_id ELSE s.write_id END
    FROM item_states AS earlier JOIN statements AS s ON s.user_id = earlier.user_id AND s.n = earlier.n + 1
),
items AS (
    SELECT user_id, item.*, last_write_id
    FROM (SELECT * FROM item_states QUALIFY n = max(n) OVER (PARTITION BY user_id))
    WHERE item IS NOT NULL
)
