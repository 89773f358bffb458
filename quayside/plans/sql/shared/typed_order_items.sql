SELECT CAST(any_value(as_number) FILTER (position = 1) AS BIGINT) AS item_id,
       CAST(any_value(as_number) FILTER (position = 2) AS BIGINT) AS order_id,
       CAST(any_value(as_number) FILTER (position = 3) AS BIGINT) AS product_id,
       CAST(any_value(as_number) FILTER (position = 4) AS BIGINT) AS quantity,
       CAST(any_value(as_number) FILTER (position = 5) AS DECIMAL(12, 2)) AS unit_price,
       CAST(any_value(as_number) FILTER (position = 6) AS DECIMAL(14, 2)) AS total_price,
       file_name AS stg_file_name, record_number AS stg_row_number, TIMESTAMP '2026-01-01' AS stg_load_ts
FROM landed_cells
WHERE table_name = 'stg_order_items'
GROUP BY file_name, record_number
