WITH parsed AS (
    SELECT DISTINCT line_id, log_group[7:] AS api_name, list_transform(
        json_extract_string(CASE WHEN json_valid(message) THEN message END, ['requestId', 'ip', 'caller', 'user',
            'requestTime', 'httpMethod', 'resourcePath', 'status', 'protocol', 'responseLength']),
        lambda v: CASE WHEN v NOT IN ('', '-') THEN v END) AS m
    FROM log_lines WHERE starts_with(log_group, '/apis/')
)
SELECT line_id, api_name, m[1] AS request_id, m[2] AS ip, m[3] AS caller, m[4] AS user_name,
    try_strptime(m[5], '%d/%b/%Y:%H:%M:%S %z') AS request_time, m[6] AS http_method, m[7] AS resource_path,
    try_cast(regexp_extract(m[8], '^\d{3}$') AS INT) AS status, m[9] AS protocol,
    try_cast(regexp_extract(m[10], '^\d+$') AS BIGINT) AS response_length
FROM parsed WHERE request_id IS NOT NULL AND request_time IS NOT NULL AND status IS NOT NULL
