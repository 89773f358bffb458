SELECT CAST(any_value(as_number) FILTER (position = 1) AS BIGINT) AS product_id,
       any_value(text) FILTER (position = 2) AS product_name,
       CAST(any_value(as_number) FILTER (position = 3) AS BIGINT) AS category_id,
       CAST(any_value(as_number) FILTER (position = 4) AS BIGINT) AS supplier_id,
       CAST(any_value(as_number) FILTER (position = 5) AS DECIMAL(12, 2)) AS price,
       CAST(any_value(as_number) FILTER (position = 6) AS DECIMAL(12, 2)) AS cost,
       CAST(any_value(as_number) FILTER (position = 7) AS BIGINT) AS stock_quantity,
       any_value(as_date) FILTER (position = 8) AS created_date,
       file_name AS stg_file_name, record_number AS stg_row_number, TIMESTAMP '2026-01-01' AS stg_load_ts
FROM landed_cells
WHERE table_name = 'stg_products'
GROUP BY file_name, record_number
