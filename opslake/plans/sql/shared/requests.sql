requests AS (SELECT DISTINCT * FROM request_log WHERE category = 'access')
