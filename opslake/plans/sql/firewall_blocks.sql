WITH {{shared/requests}},
blocks AS (SELECT DISTINCT * FROM request_log WHERE category = 'firewall' AND waf_action = 'Block')
SELECT request_id, requested_at, site, client_ip, uri,
    CASE WHEN client_ip IS NOT NULL THEN
        (SELECT count(*) FROM blocks AS other WHERE other.client_ip = b.client_ip) END AS client_blocks,
    CASE WHEN client_ip IS NOT NULL THEN
        (SELECT count(*) FROM requests AS r WHERE r.client_ip = b.client_ip AND r.status_code = '200')
    END AS client_served
FROM blocks AS b
