SELECT order_id, count(item_id) AS item_count,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(20, 0)) * unit_price), 0) AS DECIMAL(38, 2)) AS items_total,
       shipping_cost, CAST(items_total + coalesce(shipping_cost, 0) AS DECIMAL(38, 2)) AS total_amount
FROM current_orders LEFT JOIN current_order_items USING (order_id)
GROUP BY order_id, shipping_cost
