SELECT file_name, f.table_name, if(bad_records = 0, 'LOADED', 'FAILED') AS status, records AS rows_parsed,
       count(stg_row_number) AS staged_rows, count(DISTINCT entity_id) AS distinct_ids,
       max(stg_row_number) AS last_row_number, CAST(1 AS BIGINT) AS log_rows
FROM checked_files f LEFT JOIN all_typed ON stg_file_name = file_name AND bad_records = 0
GROUP BY ALL
