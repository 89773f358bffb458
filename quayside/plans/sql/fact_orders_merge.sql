WITH winners AS (
    SELECT t.*, modified_at FROM typed_orders t JOIN accepted_files ON file_name = stg_file_name
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY modified_at DESC, file_name DESC, stg_row_number DESC) = 1
), applied AS (
    SELECT w.*, if(o.order_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM winners w LEFT JOIN current_orders o ON o.order_id = w.order_id
    WHERE o.order_id IS NULL OR (
        w.modified_at > o.stg_load_ts
        AND (w.customer_id, w.order_date, w.status, w.channel, w.total_amount, w.shipping_cost)
            IS DISTINCT FROM (o.customer_id, o.order_date, o.status, o.channel, o.total_amount, o.shipping_cost))
)
SELECT order_id, customer_id, order_date, status, channel, total_amount, shipping_cost, merge_action
FROM (
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT *, 'unchanged' AS merge_action FROM current_orders ANTI JOIN applied USING (order_id)
)
