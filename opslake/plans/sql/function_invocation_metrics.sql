SELECT log_group[12:] AS function_name, date_trunc('minute', logged_at) AS period_start,
    count(*) AS invocations, avg(duration) AS avg_duration_ms, max(duration) AS max_duration_ms
FROM (
    SELECT DISTINCT *, list_filter(string_split(message, chr(9)),
        lambda f: regexp_full_match(f, 'Duration: \d+(\.\d+)? ms'))[1][11:-4]::DOUBLE AS duration
    FROM log_lines WHERE starts_with(log_group, '/functions/') AND starts_with(message, 'REPORT RequestId:')
)
GROUP BY ALL
