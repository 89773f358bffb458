SELECT file_name, f.table_name, records - bad_records AS rows_loaded, bad_records AS rows_quarantined,
       min(record_number) FILTER (reason IS NOT NULL) AS first_bad_row,
       max(record_number) FILTER (reason IS NULL) AS last_row_number
FROM checked_files f
LEFT JOIN landed_records USING (file_name)
LEFT JOIN landed_faults USING (file_name, record_number)
GROUP BY ALL
