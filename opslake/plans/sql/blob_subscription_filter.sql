SELECT DISTINCT rule_name, event_id, event_type, subject
FROM (SELECT *, CASE WHEN json_valid(event_data) THEN event_data END AS parsed FROM storage_events)
JOIN event_rules
    ON (coalesce(len(event_types), 0) = 0 OR list_contains(event_types, event_type))
    AND (coalesce(subject_begins, '') = '' OR if(case_sensitive,
        starts_with(subject, subject_begins), starts_with(lower(subject), lower(subject_begins))))
    AND (coalesce(subject_ends, '') = '' OR if(case_sensitive,
        ends_with(subject, subject_ends), ends_with(lower(subject), lower(subject_ends))))
    AND coalesce(len(contains_filters) = len(list_filter(contains_filters, lambda f:
        json_type(parsed, '$.' || f.field) = 'VARCHAR' AND len(list_filter(f.terms, lambda t:
            contains(lower(json_extract_string(parsed, '$.' || f.field)), lower(t)))) > 0)), true)
WHERE rule_kind = 'subscription' AND event_source = 'azure.storage'
