SELECT operation, logged_at::DATE AS log_date, count(*) AS entries, count(*) FILTER (outcome = 'error') AS errors,
    coalesce(sum(try_cast(details ->> 'rows_inserted' AS BIGINT)) FILTER (
        outcome = 'success' AND json_type(details, '$.rows_inserted') LIKE '%BIGINT'), 0)::BIGINT AS rows_inserted,
    max(logged_at) AT TIME ZONE 'UTC' AS last_at,
    last(CASE WHEN json_type(details, '$.error') = 'VARCHAR' THEN details ->> 'error' END
        ORDER BY epoch_seconds, entry_id) FILTER (outcome = 'error') AS last_error
FROM (SELECT *, make_timestamp((epoch_seconds::DECIMAL(30, 6) * 1000000)::BIGINT) AS logged_at FROM operation_log)
GROUP BY 1, 2
