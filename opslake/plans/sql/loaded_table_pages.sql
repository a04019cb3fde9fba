WITH loaded AS MATERIALIZED ({{csv_table_load}}),
judged AS (
    SELECT * REPLACE (CASE
        WHEN total_rows IS NULL THEN 'unknown_table'
        WHEN NOT list_contains(column_names || ['id', 'created_at'], lower(order_by)) THEN 'unknown_column'
        WHEN page_limit <= 0 OR page_offset >= total_rows THEN 'empty_page'
        ELSE 'served' END AS outcome)
    FROM (SELECT * FROM ({{page_request_validation}}) WHERE outcome = 'accepted')
    LEFT JOIN (SELECT target_table AS table_name, column_names, count(*) AS total_rows FROM loaded GROUP BY ALL)
        USING (table_name)
),
asked AS (
    SELECT judged.*, id, cell_values,
        cell_values[list_position(judged.column_names, lower(order_by))] AS sort_value
    FROM judged LEFT JOIN loaded ON table_name = target_table AND outcome = 'served'
)
SELECT call_id, outcome,
    CASE WHEN id IS NULL THEN NULL
        WHEN order_dir = 'ASC' THEN row_number() OVER (PARTITION BY call_id ORDER BY sort_value NULLS FIRST, id)
        ELSE row_number() OVER (PARTITION BY call_id ORDER BY sort_value DESC NULLS LAST, id DESC)
    END AS position,
    table_name, id, cell_values, total_rows,
    CASE WHEN outcome IN ('served', 'empty_page') THEN page_limit < total_rows - page_offset END AS has_more
FROM asked
QUALIFY position IS NULL OR position - page_offset BETWEEN 1 AND page_limit
