WITH RECURSIVE done AS (SELECT * FROM operation_log WHERE outcome = 'success'),
links AS MATERIALIZED (
    SELECT * FROM (
        SELECT details ->> 'zip_key' AS parent, unnest(json_extract_string(details, '$.extracted_files[*]')) AS child
        FROM done WHERE operation = 'extract_zip'
        UNION SELECT details ->> 'excel_key', details ->> 'csv_key' FROM done WHERE operation = 'excel_to_csv'
        UNION SELECT details ->> 'csv_key', 'table:' || nullif(details ->> 'table_name', '')
        FROM done WHERE operation = 'upload_to_rds'
    )
    WHERE parent <> '' AND child <> '' AND parent <> child
),
walks AS (
    SELECT parent AS origin, child AS descendant, [child] AS visited
    FROM links WHERE parent NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT origin, child, list_append(visited, child)
    FROM walks JOIN links ON parent = descendant WHERE NOT list_contains(visited, child)
)
SELECT origin, descendant, min(len(visited))::INT AS hops FROM walks GROUP BY ALL
