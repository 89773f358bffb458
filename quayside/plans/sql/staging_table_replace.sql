SELECT 'stg_products' AS table_name, stg_file_name, count(*) AS staged_rows, max(stg_load_ts) AS last_load
FROM stg_products GROUP BY stg_file_name
UNION ALL
SELECT table_name, file_name, records, TIMESTAMP '2026-01-01'
FROM accepted_files WHERE table_name = 'stg_customers' AND records > 0
