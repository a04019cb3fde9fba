SELECT line_id, log_group, logged_at, entry ->> 'requestId' AS request_id, entry ->> 'resourcePath' AS resource_path
FROM (SELECT DISTINCT *, CASE WHEN json_valid(message) THEN message END AS entry FROM log_lines)
WHERE starts_with(log_group, '/apis/') AND json_extract(entry, '$.status')::VARCHAR IN ('"500"', '500', '500.0')
