SELECT product_id, CAST(month AS DATE) AS stock_month, category_id, supplier_id, stock_quantity, cost,
       CAST(stock_quantity AS DECIMAL(38, 0)) * cost AS stock_value, stg_load_ts AS reported_at
FROM stg_products,
     unnest(generate_series(date_trunc('month', stg_load_ts), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m (month)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, month ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
