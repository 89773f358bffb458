SELECT order_id, problem, item_count, items_total, difference
FROM (
    SELECT order_id, count(item_id) AS item_count,
           CAST(coalesce(sum(total_price), 0) AS DECIMAL(38, 2)) AS items_total,
           CAST(total_amount - shipping_cost - items_total AS DECIMAL(38, 2)) AS difference,
           CASE WHEN count(o.stg_load_ts) = 0 THEN 'no_order'
                WHEN item_count = 0 THEN 'no_items'
                WHEN total_amount IS NULL OR shipping_cost IS NULL OR bool_or(total_price IS NULL) THEN 'incomplete'
                WHEN 200 * abs(difference) > item_count + 1 THEN 'mismatch' END AS problem
    FROM current_orders o FULL JOIN current_order_items USING (order_id)
    GROUP BY order_id, total_amount, shipping_cost
)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
