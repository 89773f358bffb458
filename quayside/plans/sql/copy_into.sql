SELECT file_name, table_name, if(bad_records = 0, 'LOADED', 'FAILED') AS status,
       records AS row_parsed, if(bad_records = 0, records, 0) AS row_count,
       record_number AS error_row, column_name AS error_column, reason AS error_reason
FROM checked_files LEFT JOIN landed_faults USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY record_number, column_position) = 1
