SELECT CAST(any_value(as_number) FILTER (position = 1) AS BIGINT) AS order_id,
       CAST(any_value(as_number) FILTER (position = 2) AS BIGINT) AS customer_id,
       any_value(as_date) FILTER (position = 3) AS order_date,
       any_value(text) FILTER (position = 4) AS status,
       any_value(text) FILTER (position = 5) AS channel,
       CAST(any_value(as_number) FILTER (position = 6) AS DECIMAL(14, 2)) AS total_amount,
       CAST(any_value(as_number) FILTER (position = 7) AS DECIMAL(10, 2)) AS shipping_cost,
       file_name AS stg_file_name, record_number AS stg_row_number, TIMESTAMP '2026-01-01' AS stg_load_ts
FROM landed_cells
WHERE table_name = 'stg_orders'
GROUP BY file_name, record_number
