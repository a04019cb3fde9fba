WITH RECURSIVE statements AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS n,
        epoch_us(least(lead(written_at) OVER in_order, TIMESTAMPTZ '2025-04-01 00:00:00+00')) AS holds_until,
        struct_pack(last_write_id := write_id, email, account_status, created_at, expires_at, credit) AS given
    FROM (SELECT DISTINCT * FROM item_writes WHERE received_at <= written_at + INTERVAL 48 HOURS)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY written_at, write_id)
),
-- One step per statement: the item just after it, from what is left of the item before it.
states AS (
    SELECT user_id, n, written_at, holds_until, CASE WHEN verb IN ('PUT', 'INSERT') THEN given END AS item
    FROM statements WHERE n = 1
    UNION ALL
    SELECT s.user_id, s.n, s.written_at, s.holds_until,
        CASE
            WHEN verb = 'PUT' OR (verb = 'INSERT' AND alive IS NULL) THEN given
            WHEN verb = 'INSERT' THEN alive
            WHEN verb = 'UPDATE' AND alive IS NOT NULL THEN struct_pack(
                last_write_id := s.write_id,
                email := coalesce(s.email, alive.email),
                account_status := coalesce(s.account_status, alive.account_status),
                created_at := coalesce(s.created_at, alive.created_at),
                expires_at := coalesce(s.expires_at, alive.expires_at),
                credit := coalesce(s.credit, alive.credit))
        END
    FROM (
        SELECT user_id, n, CASE WHEN item.expires_at <= holds_until // 1000000 THEN NULL ELSE item END AS alive
        FROM states
    ) AS earlier
    JOIN statements AS s ON s.user_id = earlier.user_id AND s.n = earlier.n + 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n) AS expiry_no,
    greatest(to_timestamp(item.expires_at), written_at) AS expired_at, item.*
FROM states
WHERE item.expires_at <= holds_until // 1000000 AND epoch_us(written_at) <= holds_until
