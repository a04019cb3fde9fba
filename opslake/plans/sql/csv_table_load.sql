WITH {{shared/import_files}}
SELECT target_table, row_number() OVER (PARTITION BY target_table ORDER BY object_key, record_no) AS id,
    object_key, record_no, column_names,
    list_transform(column_names, lambda n: fields[list_position(header_names, n)]) AS cell_values
FROM good_records JOIN import_files USING (object_key)
WHERE outcome = 'loaded'
