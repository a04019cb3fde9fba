WITH {{shared/inventory}},
cut AS (
    SELECT bucket, page_no, min(object_key) AS first_key, max(object_key) AS last_key, count(*)::INT AS entries,
        (count(*) FILTER (contains(lower(object_key), 'report')))::INT AS matches
    FROM (SELECT *, (row_number() OVER (PARTITION BY bucket ORDER BY object_key) + 99) // 100 AS page_no FROM inventory)
    GROUP BY bucket, page_no
)
SELECT bucket, page_no, lag(last_key) OVER w AS after_key, first_key, last_key, entries, matches,
    (sum(matches) OVER w)::BIGINT AS matches_so_far, lead(page_no) OVER w IS NOT NULL AS has_more
FROM cut WINDOW w AS (PARTITION BY bucket ORDER BY page_no)
