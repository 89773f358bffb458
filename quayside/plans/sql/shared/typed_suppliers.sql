SELECT CAST(any_value(as_number) FILTER (position = 1) AS BIGINT) AS supplier_id,
       any_value(text) FILTER (position = 2) AS supplier_name,
       any_value(text) FILTER (position = 3) AS contact_email,
       any_value(text) FILTER (position = 4) AS phone,
       file_name AS stg_file_name, record_number AS stg_row_number, TIMESTAMP '2026-01-01' AS stg_load_ts
FROM landed_cells
WHERE table_name = 'stg_suppliers'
GROUP BY file_name, record_number
