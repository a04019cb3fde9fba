WITH {{shared/requests}}
SELECT request_id, row_number() OVER (ORDER BY requested_at DESC, request_id DESC) AS position,
    requested_at, site, status_code, duration_ms,
    coalesce(regexp_full_match(status_code, '[123]\d\d'), false) AS success
FROM requests
WHERE requested_at > TIMESTAMPTZ '2025-03-31 23:50:00+00' AND requested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
