WITH {{shared/requests}}
SELECT request_id, client_ip, date_trunc('minute', requested_at) AS minute_start,
    row_number() OVER (PARTITION BY client_ip, minute_start ORDER BY requested_at, request_id) AS request_no,
    count(*) OVER (PARTITION BY client_ip, minute_start) AS minute_requests
FROM requests WHERE client_ip IS NOT NULL QUALIFY request_no > 100
