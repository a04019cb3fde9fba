WITH {{shared/requests}}
SELECT site, client_ip, count(*) AS estimated_requests,
    (sum(count(*)) OVER (PARTITION BY site))::BIGINT AS site_requests
FROM requests WHERE client_ip IS NOT NULL GROUP BY site, client_ip
QUALIFY estimated_requests >= site_requests * 0.01::DOUBLE
