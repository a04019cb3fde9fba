WITH {{shared/requests}}
SELECT site, path,
    path || CASE WHEN ends_with(path, '/') THEN 'index.html' WHEN contains(path, '.') THEN '' ELSE '.html' END AS origin_path,
    CASE WHEN regexp_matches(lower(path), '\.(css|js|woff|woff2|ttf|eot)$') THEN 'code_font'
        WHEN regexp_matches(lower(path), '\.(jpg|jpeg|png|gif|svg|ico)$') THEN 'image'
        WHEN starts_with(path, '/static/') THEN 'static_path' ELSE 'default' END AS cache_class,
    if(cache_class = 'default', 3600, 86400) AS ttl_seconds,
    if(starts_with(path, '/static/'), 31536000, 86400) AS max_ttl_seconds,
    count(*) AS requests, coalesce(sum(response_bytes), 0)::BIGINT AS response_bytes
FROM (SELECT *, split_part(uri, '?', 1) AS path FROM requests WHERE uri IS NOT NULL)
GROUP BY site, path
