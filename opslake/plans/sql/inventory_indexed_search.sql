WITH {{shared/calls}}, {{shared/searches}}
SELECT term, bucket, object_key
FROM (SELECT DISTINCT search_name AS term FROM searches WHERE search_name <> '' AND wanted >= 1)
JOIN (SELECT DISTINCT bucket, object_key FROM object_listings) ON contains(lower(object_key), term)
