SELECT *
FROM (SELECT order_id, count(*) AS item_rows, min(stg_load_ts) AS first_item_load FROM stg_order_items GROUP BY ALL)
LEFT JOIN (SELECT order_id, min(stg_load_ts) AS first_order_load FROM stg_orders GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL AND (first_order_load <= first_item_load + INTERVAL 30 MINUTE) IS NOT TRUE
