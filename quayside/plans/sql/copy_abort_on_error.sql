SELECT folder, table_name, if(error_file IS NULL, 'LOADED', 'FAILED') AS status, files, rows_parsed,
       if(error_file IS NULL, rows_parsed, 0) AS rows_loaded, error_file, error_row, error_column, error_reason
FROM folder_loads
