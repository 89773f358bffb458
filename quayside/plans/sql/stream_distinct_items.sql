SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, total_price FROM stg_order_items
