-- The log rows for the attempts of the snapshot's last month, apart from the ids.
SELECT table_name, stage_location AS stage_path, row_count AS rows_loaded, row_parsed AS rows_parsed,
       status, first_error_message AS error_message,
       TIMESTAMP '2025-12-01' AS load_start_ts, TIMESTAMP '2026-01-01' AS load_end_ts
FROM copy_history JOIN source_layouts USING (table_name)
WHERE load_time >= TIMESTAMP '2025-12-01'
