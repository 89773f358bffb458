SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) AS total_amount,
       CAST(coalesce(sum(shipping_cost), 0) AS DECIMAL(38, 2)) AS shipping_cost
FROM current_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
