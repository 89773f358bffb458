WITH added AS (
    SELECT file_name AS stg_file_name FROM tried_files WHERE clean
), catalogue AS (
    SELECT * FROM (FROM stg_products UNION ALL BY NAME FROM typed_products SEMI JOIN added USING (stg_file_name))
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
), headers AS (
    SELECT * FROM (FROM stg_orders UNION ALL BY NAME FROM typed_orders SEMI JOIN added USING (stg_file_name))
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
), items AS (
    SELECT * FROM (FROM stg_order_items UNION ALL BY NAME FROM typed_order_items SEMI JOIN added USING (stg_file_name))
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category_id, count(*) AS item_count,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(38, 2)) AS revenue
FROM items LEFT JOIN headers USING (order_id) LEFT JOIN catalogue USING (product_id)
GROUP BY ALL
