calls AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS request
    FROM (SELECT DISTINCT * FROM function_calls)
)
