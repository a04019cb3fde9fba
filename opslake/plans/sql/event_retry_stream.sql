WITH attempts AS (
    SELECT event_id, attempt_no::INT AS attempt_no,
        received_at + to_seconds(coalesce(sum(least(30 * 2 ** (attempt_no - 1), 3600)) OVER earlier, 0)) AS due_at,
        floor((epoch_us(due_at) - epoch_us(coalesce(event_time, received_at))) / 1e6)::BIGINT AS age_seconds,
        CASE WHEN age_seconds > if(is_blob, 86400, 3600) THEN 'expired'
            WHEN attempt_no > failed_attempts THEN 'delivered'
            WHEN attempt_no = if(is_blob, 30, 3) THEN 'exhausted'
            ELSE 'retry' END AS outcome
    FROM (SELECT DISTINCT *, event_source = 'azure.storage' AS is_blob FROM storage_events),
        unnest(generate_series(1, least(greatest(failed_attempts, 0) + 1, 30))) AS numbers(attempt_no)
    WINDOW earlier AS (PARTITION BY event_id ORDER BY attempt_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM attempts
QUALIFY attempt_no <= min(attempt_no) FILTER (outcome <> 'retry') OVER (PARTITION BY event_id)
