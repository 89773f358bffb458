SELECT CAST(any_value(as_number) FILTER (position = 1) AS BIGINT) AS customer_id,
       any_value(text) FILTER (position = 2) AS first_name,
       any_value(text) FILTER (position = 3) AS last_name,
       any_value(text) FILTER (position = 4) AS email,
       any_value(text) FILTER (position = 5) AS phone,
       any_value(as_date) FILTER (position = 6) AS birth_date,
       any_value(text) FILTER (position = 7) AS gender,
       any_value(text) FILTER (position = 8) AS city,
       any_value(text) FILTER (position = 9) AS state,
       CAST(any_value(as_number) FILTER (position = 10) AS BIGINT) AS region_id,
       any_value(as_date) FILTER (position = 11) AS registration_date,
       any_value(text) FILTER (position = 12) AS customer_segment,
       file_name AS stg_file_name, record_number AS stg_row_number, TIMESTAMP '2026-01-01' AS stg_load_ts
FROM landed_cells
WHERE table_name = 'stg_customers'
GROUP BY file_name, record_number
