WITH records AS (
    SELECT object_key, record_no,
        list_transform(regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM csv_records WHERE starts_with(object_key, 'INPUT/lista/')
),
headers AS (
    SELECT object_key, list_transform(fields, lambda f: replace(lower(f), ' ', '_')) AS column_names
    FROM records WHERE record_no = 1
),
named AS (
    SELECT object_key, record_no, column_names,
        list_transform(column_names, lambda n, i: nullif(fields[i], '')) AS cell_values
    FROM records JOIN headers USING (object_key)
    WHERE record_no > 1 AND len(list_distinct(column_names)) = len(column_names)
)
SELECT object_key, record_no, 'OUTPUT/esiti/' || object_key[13:] AS output_key,
    cell_values[list_position(column_names, 'nome')] AS nome,
    cell_values[list_position(column_names, 'cognome')] AS cognome,
    cell_values[list_position(column_names, 'eta')] AS eta,
    column_names, cell_values
FROM named
WHERE nome IS NOT NULL AND cognome IS NOT NULL AND regexp_full_match(eta, ' *[+-]?\d+(\.\d+)? *')
    AND trunc(try_cast(eta AS DOUBLE)) BETWEEN 19 AND 41
