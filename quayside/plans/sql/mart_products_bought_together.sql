WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (
        SELECT DISTINCT order_id, product_id FROM current_order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.holders AS orders_a, b.holders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holders * b.holders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3
