WITH postings AS (
    SELECT DISTINCT bucket, object_key, substr(lower(object_key), place, 3) AS gram
    FROM (SELECT DISTINCT bucket, object_key FROM object_listings),
        unnest(range(1, length(lower(object_key)) - 1)) AS places(place)
)
SELECT bucket, gram, count(*) AS entries, min(object_key) AS first_key, max(object_key) AS last_key
FROM postings GROUP BY bucket, gram
