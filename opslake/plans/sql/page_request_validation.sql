WITH {{shared/calls}},
checked AS (
    SELECT call_id, coalesce(request ->> 'table_name', '') AS table_name,
        coalesce(request ->> 'order_by', 'id') AS order_by,
        upper(coalesce(request ->> 'order_dir', 'DESC')) AS order_dir,
        try_cast(regexp_extract(coalesce(request ->> 'limit', '100'), '^[+-]?\d+$') AS BIGINT) AS wanted,
        try_cast(regexp_extract(coalesce(request ->> 'offset', '0'), '^[+-]?\d+$') AS BIGINT) AS skipped,
        CASE WHEN request IS NULL THEN 'bad_json'
            WHEN wanted IS NULL OR skipped IS NULL THEN 'bad_number'
            WHEN table_name = '' THEN 'missing_table'
            WHEN json_type(request, '$.table_name') = 'BOOLEAN'
                OR NOT regexp_full_match(table_name, '[A-Za-z_][A-Za-z0-9_]{0,63}') THEN 'bad_table'
            WHEN json_type(request, '$.order_by') = 'BOOLEAN'
                OR NOT regexp_full_match(order_by, '[A-Za-z_][A-Za-z0-9_]{0,63}') THEN 'bad_order_by'
            WHEN order_dir NOT IN ('ASC', 'DESC') THEN 'bad_direction' ELSE 'accepted' END AS outcome
    FROM calls WHERE function_name = 'read_from_rds'
)
SELECT call_id, outcome, table_name, order_by, order_dir,
    least(wanted, 1000) AS page_limit, greatest(skipped, 0) AS page_offset
FROM checked WHERE outcome = 'accepted'
UNION ALL BY NAME SELECT call_id, outcome FROM checked WHERE outcome <> 'accepted'
