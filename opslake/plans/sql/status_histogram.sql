WITH {{shared/requests}}
SELECT row_number() OVER (ORDER BY count(*) DESC, status_code NULLS LAST)::INT AS position,
    status_code, count(*) AS requests
FROM requests
WHERE requested_at > TIMESTAMPTZ '2025-03-31 23:00:00+00' AND requested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY status_code
