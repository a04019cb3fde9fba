WITH {{shared/current_objects}},
offers(bucket, object_key, tag_name, tag_value, tag_source, strength) AS (
    SELECT bucket, object_key, 'Environment', 'Dev', 'default', 0 FROM current_objects
    UNION ALL SELECT bucket, object_key, 'Owner', 'platform', 'default', 0 FROM current_objects
    UNION ALL SELECT bucket, object_key, tag.name, tag.value, 'object', place
        FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM current_objects)
    UNION ALL SELECT bucket, object_key, 'Project', bucket, 'enforced', 2147483647 FROM current_objects
)
SELECT * EXCLUDE (strength) FROM offers WHERE tag_name IS NOT NULL
QUALIFY strength = max(strength) OVER (PARTITION BY bucket, object_key, tag_name)
