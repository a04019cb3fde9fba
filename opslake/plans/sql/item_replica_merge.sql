WITH arrivals AS (
    SELECT *, max(strength) OVER (PARTITION BY user_id ORDER BY received_at, write_id) > strength AS is_stale
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY written_at, write_id) AS strength
        FROM (SELECT DISTINCT * FROM item_writes))
)
SELECT user_id, arg_max(write_id, strength) AS write_id, arg_max(verb, strength) AS verb,
    arg_max(replica_region, strength) AS replica_region, max(written_at) AS written_at, count(*) AS writes,
    count(DISTINCT replica_region) AS regions, count(*) FILTER (is_stale) AS stale_writes
FROM arrivals GROUP BY user_id
