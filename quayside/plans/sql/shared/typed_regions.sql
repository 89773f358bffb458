SELECT CAST(any_value(as_number) FILTER (position = 1) AS BIGINT) AS region_id,
       any_value(text) FILTER (position = 2) AS region_name,
       any_value(text) FILTER (position = 3) AS region_code,
       file_name AS stg_file_name, record_number AS stg_row_number, TIMESTAMP '2026-01-01' AS stg_load_ts
FROM landed_cells
WHERE table_name = 'stg_regions'
GROUP BY file_name, record_number
