SELECT entity_id AS customer_id, stg_file_name, stg_row_number, stg_load_ts, column_name,
       earlier[position] AS old_value, content[position] AS new_value
FROM (
    SELECT *, lag(content) OVER (PARTITION BY entity_id ORDER BY stg_load_ts, stg_file_name, stg_row_number) AS earlier
    FROM all_staged WHERE table_name = 'stg_customers' AND entity_id IS NOT NULL
)
JOIN source_columns USING (table_name)
WHERE earlier IS NOT NULL AND old_value IS DISTINCT FROM new_value
