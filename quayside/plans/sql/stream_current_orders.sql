SELECT * FROM current_orders JOIN (SELECT order_id, count(*) AS versions FROM stg_orders GROUP BY ALL) USING (order_id)
