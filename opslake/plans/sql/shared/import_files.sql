records AS (
    SELECT object_key, record_no, record_text = '' AS is_empty,
        list_transform(regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM csv_records WHERE starts_with(object_key, 'imports/')
),
headed AS (
    SELECT object_key,
        CASE WHEN len(string_split(object_key, '/')) >= 3 THEN string_split(object_key, '/')[2]
            ELSE 'imported_data' END AS target_table,
        any_value(list_transform(fields, lambda f: lower(trim(f, ' ')))) FILTER (record_no = 1) AS header_names
    FROM records GROUP BY object_key
),
checked AS (
    SELECT *, coalesce(len(header_names) = len(list_distinct(list_filter(header_names, lambda f:
        regexp_full_match(f, '[a-z_][a-z0-9_]{0,63}') AND f NOT IN ('id', 'created_at')))), false) AS is_valid
    FROM headed
),
good_records AS (
    SELECT records.* FROM records JOIN checked USING (object_key)
    WHERE record_no > 1 AND NOT is_empty AND len(fields) = len(header_names)
),
import_files AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(target_table, '[A-Za-z_][A-Za-z0-9_]{0,63}') THEN 'bad_table'
        WHEN NOT is_valid THEN 'bad_header'
        WHEN NOT list_has_all(column_names, header_names) THEN 'unknown_column'
        WHEN object_key IN (SELECT object_key FROM good_records
            WHERE list_max(list_transform(fields, lambda f: length(f))) > 255) THEN 'value_too_long'
        ELSE 'loaded' END AS outcome
    FROM checked LEFT JOIN (
        SELECT target_table, arg_min(header_names, object_key) AS column_names
        FROM checked WHERE is_valid GROUP BY target_table
    ) USING (target_table)
)
