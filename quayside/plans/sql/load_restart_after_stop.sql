SELECT file_name, if(error_file IS NULL, 'LOADED', 'FAILED') AS status,
       CAST(error_file IS NULL AS BIGINT) AS loaded_entries, count(stg_row_number) AS staged_rows,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(38, 2)) AS total_price
FROM checked_files
JOIN folder_loads USING (folder, table_name)
LEFT JOIN typed_order_items ON stg_file_name = file_name AND error_file IS NULL
WHERE table_name = 'stg_order_items'
GROUP BY file_name, error_file
