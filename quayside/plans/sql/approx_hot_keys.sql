SELECT table_name, column_name, key_value, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER (PARTITION BY table_name, column_name) AS BIGINT) AS total_rows
FROM (
    SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_id', order_id FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', product_id FROM stg_order_items
)
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY 100 * estimated_rows >= total_rows
