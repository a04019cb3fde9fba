WITH {{shared/current_objects}},
beginnings AS (SELECT *, unnest(generate_series(0, length(object_key))) AS cut FROM current_objects)
SELECT bucket, left(object_key, cut) AS folder, (len(string_split(folder, '/')) - 1)::INT AS depth,
    count(*) AS objects, count(*) FILTER (NOT contains(object_key[cut + 1:], '/')) AS direct_objects,
    sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS newest_modified
FROM beginnings WHERE cut = 0 OR object_key[cut] = '/'
GROUP BY bucket, folder
