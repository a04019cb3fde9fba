WITH {{shared/requests}},
clients AS (
    SELECT coalesce(client_ip, '') AS client_ip, upper(coalesce(country, '')) AS country, count(*) AS requests
    FROM requests GROUP BY 1, 2
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(client_ip, '\d{1,3}(\.\d{1,3}){3}')
        THEN string_split(client_ip, '.')::INT[] END AS o
    FROM clients
)
SELECT client_ip, country, requests,
    CASE WHEN list_max(o) > 255 THEN NULL
        WHEN o = [203, 0, 113, 7] THEN '203.0.113.7/32'
        WHEN o[:3] = [198, 51, 100] AND o[4] < 128 THEN '198.51.100.0/25'
        WHEN o[:3] = [10, 0, 1] THEN '10.0.1.0/24'
        WHEN o[:2] = [10, 0] AND o[3] < 128 THEN '10.0.0.0/17'
        WHEN o[1] = 172 AND o[2] BETWEEN 16 AND 31 THEN '172.16.0.0/12'
        WHEN o[1] = 10 AND o[2] BETWEEN 32 AND 63 THEN '10.32.0.0/11' END AS network,
    country IN ('IT', 'FR', 'DE', 'ES') AS country_allowed, network IS NOT NULL AND country_allowed AS allowed
FROM parsed
