SELECT DISTINCT request_id, requested_at, waf_action = 'Block' AS blocked,
    uri, user_agent, http_method, country, site
FROM request_log WHERE category = 'firewall'
ORDER BY requested_at DESC, request_id DESC LIMIT 20
