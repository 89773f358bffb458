SELECT table_name, file_name, stage_location, load_time, row_count, row_parsed, status, first_error_message
FROM copy_history
WHERE table_name = 'stg_orders' AND load_time >= TIMESTAMP '2025-01-01'
