WITH attempts AS (
    SELECT probe_round, min(requested_at) AS started_at, max(duration_ms) FILTER (uri = '/health') AS slowest,
        coalesce(list(uri) FILTER (status_code = '200'), []) AS answered
    FROM request_log WHERE category = 'probe' AND probe_round IS NOT NULL GROUP BY probe_round
)
SELECT probe_round, started_at, (4 - len(failed_checks))::INT AS passed, failed_checks, passed >= 3 AS healthy,
    CASE WHEN passed = 4 THEN slowest < 2000 END AS fast
FROM (SELECT *, list_filter(['/health', '/ready', '/', '/api/status'],
    lambda u: NOT list_contains(answered, u)) AS failed_checks FROM attempts)
