WITH ordered AS (
    SELECT 'default' AS request_name, 0 AS skipped, 100 AS wanted,
        row_number() OVER (ORDER BY o_orderkey DESC) AS position, * FROM orders
    UNION ALL
    SELECT 'deep', 1200, 1000, row_number() OVER (ORDER BY o_totalprice NULLS FIRST, o_orderkey), * FROM orders
)
SELECT request_name, position, o_orderkey, o_orderstatus, o_totalprice,
    strftime(o_orderdate, '%Y-%m-%d %H:%M:%S') AS o_orderdate,
    count(*) OVER (PARTITION BY request_name) AS page_rows,
    (SELECT count(*) FROM orders) AS total_rows,
    skipped + wanted < (SELECT count(*) FROM orders) AS has_more
FROM ordered WHERE position BETWEEN skipped + 1 AND skipped + wanted
