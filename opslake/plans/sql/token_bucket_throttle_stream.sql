WITH RECURSIVE {{shared/requests}},
numbered AS MATERIALIZED (
    SELECT request_id, api_key_id, requested_at, row_number() OVER w AS n,
        epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) AS waited
    FROM requests WHERE api_key_id IS NOT NULL
    WINDOW w AS (PARTITION BY api_key_id ORDER BY requested_at, request_id)
),
-- What each request finds in its bucket, in microseconds of refilling: a token is 20000.
found AS (
    SELECT api_key_id, n, 2000000::BIGINT AS credit FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.api_key_id, r.n, least(2000000, credit - if(credit >= 20000, 20000, 0) + waited)
    FROM found JOIN numbered AS r ON r.api_key_id = found.api_key_id AND r.n = found.n + 1
)
SELECT request_id, api_key_id, requested_at, credit >= 20000 AS admitted
FROM numbered JOIN found USING (api_key_id, n)
