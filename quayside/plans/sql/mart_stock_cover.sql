SELECT product_id, stock_quantity,
       CAST(CAST(stock_quantity AS DECIMAL(20, 0)) * cost AS DECIMAL(38, 2)) AS stock_value,
       max(order_date) AS last_sale,
       CAST(coalesce(sum(quantity) FILTER (DATE '2026-01-01' - order_date <= 90), 0) AS BIGINT) AS units_90d,
       90 * CAST(stock_quantity AS DOUBLE) / nullif(units_90d, 0) AS days_of_cover
FROM current_products
LEFT JOIN (
    SELECT product_id, quantity, order_date FROM current_order_items JOIN current_orders USING (order_id)
    WHERE quantity > 0 AND order_date < DATE '2026-01-01'
) USING (product_id)
GROUP BY product_id, stock_quantity, cost
