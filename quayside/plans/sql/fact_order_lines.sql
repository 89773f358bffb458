WITH versions AS (
    SELECT customer_id, region_id, customer_segment, CAST(stg_load_ts AS DATE) AS loaded_on,
           row_number() OVER (PARTITION BY customer_id ORDER BY stg_load_ts, stg_file_name, stg_row_number) AS nth
    FROM stg_customers
), buyers AS (
    SELECT order_id, region_id, customer_segment
    FROM current_orders JOIN versions USING (customer_id)
    WHERE nth = 1 OR loaded_on <= order_date
    QUALIFY nth = max(nth) OVER (PARTITION BY order_id)
)
SELECT item_id, order_id, order_date, channel, customer_id, region_id, customer_segment, product_id,
       category_id, supplier_id, quantity, total_price AS revenue,
       CAST(CAST(quantity AS DECIMAL(20, 0)) * cost AS DECIMAL(38, 2)) AS line_cost,
       CAST(revenue - line_cost AS DECIMAL(38, 2)) AS margin
FROM current_order_items
LEFT JOIN current_orders USING (order_id)
LEFT JOIN buyers USING (order_id)
LEFT JOIN current_products USING (product_id)
