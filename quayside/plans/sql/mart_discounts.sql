SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category_id, count(*) AS item_count,
       count(*) FILTER (unit_price < price) AS discounted_items, sum(units * price) AS list_value,
       CAST(coalesce(sum(units * (price - unit_price)) FILTER (unit_price < price), 0) AS DECIMAL(38, 2))
           AS discount_amount
FROM (
    SELECT order_date, category_id, CAST(quantity AS DECIMAL(20, 0)) AS units, unit_price, price
    FROM current_order_items JOIN current_orders USING (order_id) JOIN stg_products p USING (product_id)
    WHERE CAST(p.stg_load_ts AS DATE) <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY p.stg_load_ts DESC, p.stg_file_name DESC, p.stg_row_number DESC) = 1
)
WHERE price IS NOT NULL AND units IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ALL
