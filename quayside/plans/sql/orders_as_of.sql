SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM stg_orders
WHERE order_id IS NOT NULL AND stg_load_ts <= TIMESTAMP '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stg_load_ts, stg_file_name, stg_row_number) = versions
