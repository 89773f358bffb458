WITH checks AS (
    SELECT 'stg_products' AS table_name, stg_file_name, stg_row_number, stg_load_ts, product_id AS entity_id,
           abs(cost - 0.6 * price) <= 0.01 AS cost_share,
           stock_quantity BETWEEN 10 AND 500 AS stock_range
    FROM stg_products
    UNION ALL BY NAME
    SELECT 'stg_customers' AS table_name, stg_file_name, stg_row_number, stg_load_ts, customer_id AS entity_id,
           gender IN ('M', 'F') AS gender_code,
           customer_segment IN ('Bronze', 'Prata', 'Ouro', 'Platinum') AS segment_code
    FROM stg_customers
    UNION ALL BY NAME
    SELECT 'stg_orders' AS table_name, stg_file_name, stg_row_number, stg_load_ts, order_id AS entity_id,
           status IN ('Processando', 'Enviado', 'Entregue') AS status_code,
           channel IN ('Website', 'Marketplace') AS channel_code,
           shipping_cost BETWEEN 0 AND 50 AS shipping_range
    FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS table_name, stg_file_name, stg_row_number, stg_load_ts, item_id AS entity_id,
           quantity BETWEEN 1 AND 3 AS quantity_range,
           200 * abs(total_price - CAST(quantity AS DECIMAL(20, 0)) * unit_price)
               <= abs(CAST(quantity AS DECIMAL(20, 0))) + 1 AS line_total
    FROM stg_order_items
)
SELECT table_name, stg_file_name, stg_row_number, stg_load_ts, rule_name, entity_id
FROM (UNPIVOT checks ON COLUMNS('_(share|range|code|total)$') INTO NAME rule_name VALUE holds)
WHERE NOT holds
