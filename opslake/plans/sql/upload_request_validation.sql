WITH {{shared/calls}},
checked AS (
    SELECT call_id, CASE WHEN json_type(request, '$.filename') = 'VARCHAR'
            THEN regexp_replace(request ->> 'filename', '^\s+|\s+$', '', 'g') ELSE '' END AS trimmed,
        CASE coalesce(json_type(request, '$.expires_in'), 'absent') WHEN 'absent' THEN 3600
            WHEN 'UBIGINT' THEN try_cast(request ->> 'expires_in' AS INT) END AS lifetime,
        CASE WHEN request IS NULL THEN 'bad_json'
            WHEN trimmed = '' THEN 'missing_name'
            WHEN contains(trimmed, chr(0)) THEN 'nul_character'
            WHEN trimmed[1] = '/' THEN 'absolute_path'
            WHEN regexp_matches(trimmed, '/\.\.(/|$)|^(\.?/)*\.\.') THEN 'traversal'
            WHEN strlen(trimmed) > 1024 THEN 'too_long'
            WHEN lifetime BETWEEN 1 AND 604800 THEN 'accepted' ELSE 'bad_expiry' END AS outcome
    FROM calls WHERE function_name = 'presigned_url'
)
SELECT call_id, outcome, CASE WHEN outcome = 'accepted' THEN trimmed END AS filename,
    CASE WHEN outcome = 'accepted' THEN lifetime END AS expires_in
FROM checked
