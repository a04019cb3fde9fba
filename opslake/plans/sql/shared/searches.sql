searches AS (
    SELECT call_id, lower(trim(request ->> 'name', ' ')) AS search_name,
        CASE WHEN NOT json_exists(request, '$.limit') THEN 50
            WHEN regexp_full_match(request ->> 'limit', '\d+') THEN least((request ->> 'limit')::DOUBLE, 500)
        END AS wanted
    FROM calls WHERE function_name = 'search_files' AND json_type(request, '$.name') = 'VARCHAR'
)
