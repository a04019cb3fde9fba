SELECT DISTINCT rule_name, event_id, event_type, detail.bucket.name AS bucket, detail.object.key AS object_key
FROM storage_events JOIN event_rules
    ON (coalesce(len(event_sources), 0) = 0 OR list_contains(event_sources, event_source))
    AND (coalesce(len(event_types), 0) = 0 OR list_contains(event_types, event_type))
    AND (coalesce(len(bucket_names), 0) = 0 OR list_contains(bucket_names, detail.bucket.name))
    AND (coalesce(len(key_prefixes), 0) = 0
        OR len(list_filter(key_prefixes, lambda p: starts_with(detail.object.key, p))) > 0)
WHERE rule_kind = 'pattern'
