SELECT file_name, record_number, position AS column_position, column_name, reason, text AS raw_value
FROM landed_cells WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, record_number, 0, NULL, 'quoting', NULL
FROM landed_records WHERE pieces IS NULL AND table_name IS NOT NULL
