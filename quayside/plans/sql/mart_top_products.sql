SELECT order_quarter, category_id,
       CAST(row_number() OVER (PARTITION BY order_quarter, category_id ORDER BY revenue DESC, product_id)
            AS INTEGER) AS sales_rank,
       product_id, product_name, revenue, orders
FROM (
    SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS order_quarter, category_id, product_id,
           product_name, sum(total_price) AS revenue, count(DISTINCT order_id) AS orders
    FROM current_order_items JOIN current_orders USING (order_id) JOIN current_products USING (product_id)
    WHERE total_price IS NOT NULL AND order_date IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
