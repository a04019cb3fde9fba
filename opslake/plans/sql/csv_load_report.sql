WITH {{shared/import_files}}
SELECT object_key, target_table, outcome,
    count(g.record_no) FILTER (outcome = 'loaded') AS rows_inserted,
    count(*) FILTER (outcome = 'loaded' AND r.record_no > 1 AND g.record_no IS NULL) AS rows_skipped
FROM import_files JOIN records AS r USING (object_key)
    LEFT JOIN good_records AS g USING (object_key, record_no)
GROUP BY ALL
