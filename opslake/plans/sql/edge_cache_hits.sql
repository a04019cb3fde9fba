WITH RECURSIVE {{shared/requests}},
gets AS MATERIALIZED (
    SELECT *, split_part(uri, '?', 1) AS path,
        row_number() OVER (ORDER BY requested_at, request_id) AS place,
        requested_at + to_seconds(if(starts_with(path, '/static/')
            OR regexp_matches(lower(path), '\.(css|js|woff2?|ttf|eot|jpe?g|png|gif|svg|ico)$'), 86400, 3600)) AS expiry
    FROM requests WHERE http_method = 'GET' AND uri IS NOT NULL AND starts_with(site, 'web-')
),
-- One step per copy: the first request that can be kept once the copy before has expired.
copies AS (
    SELECT site, path, min(place) AS place, min(expiry) AS expiry FROM gets WHERE status_code = '200' GROUP BY ALL
    UNION ALL
    SELECT site, path, min(gets.place), min(gets.expiry)
    FROM copies JOIN gets USING (site, path)
    WHERE status_code = '200' AND requested_at >= copies.expiry GROUP BY site, path
),
judged AS (
    SELECT gets.*, coalesce(gets.place = copies.place, false) AS stores,
        coalesce(gets.place > copies.place AND requested_at < copies.expiry, false) AS is_hit
    FROM gets ASOF LEFT JOIN copies
        ON gets.site = copies.site AND gets.path = copies.path AND gets.place >= copies.place
)
SELECT site, to_timestamp(epoch_us(requested_at) // 3600000000 * 3600) AS period_start,
    count(*) FILTER (is_hit) AS hits, count(*) FILTER (NOT is_hit) AS misses, count(*) FILTER (stores) AS copies_stored,
    coalesce(sum(response_bytes) FILTER (is_hit), 0)::BIGINT AS hit_bytes,
    coalesce(sum(response_bytes) FILTER (NOT is_hit), 0)::BIGINT AS origin_bytes
FROM judged GROUP BY 1, 2
