SELECT table_name, stage_location AS stage_path, row_count AS rows_loaded, row_parsed AS rows_parsed, status,
       first_error_message AS error_message, file_name, TIMESTAMP '2025-01-01' AS load_start_ts
FROM copy_history JOIN source_layouts USING (table_name)
WHERE load_time >= TIMESTAMP '2025-01-01'
