SELECT supplier_id, category_id, supplier_name, category_name, count(DISTINCT product_id) AS products,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(38, 2)) AS revenue,
       CAST(coalesce(sum(total_price - CAST(quantity AS DECIMAL(20, 0)) * cost), 0) AS DECIMAL(38, 2)) AS margin
FROM current_products
LEFT JOIN current_order_items USING (product_id)
LEFT JOIN current_suppliers USING (supplier_id)
LEFT JOIN current_categories USING (category_id)
GROUP BY ALL
