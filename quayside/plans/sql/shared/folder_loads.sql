-- One table's files in one folder, and the first fault among them.
SELECT folder, table_name, files, rows_parsed, error_file, error_row, error_column, error_reason
FROM (
    SELECT folder, table_name, count(*) AS files, CAST(sum(records) AS BIGINT) AS rows_parsed
    FROM checked_files GROUP BY ALL
)
LEFT JOIN (
    SELECT folder, table_name, file_name AS error_file, record_number AS error_row,
           column_name AS error_column, reason AS error_reason
    FROM landed_faults JOIN landed_files USING (file_name)
    QUALIFY row_number() OVER (
        PARTITION BY folder, table_name ORDER BY file_name, record_number, column_position) = 1
) USING (folder, table_name)
