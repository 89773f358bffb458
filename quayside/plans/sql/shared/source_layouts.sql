-- The staging tables in loading order. Each source column is name:type:size, in file order.
SELECT * FROM (VALUES
    (1, 'stg_regions', 'region_id:whole:0 region_name:text:100 region_code:text:10'),
    (2, 'stg_categories', 'category_id:whole:0 category_name:text:100 category_description:text:1000'),
    (3, 'stg_suppliers', 'supplier_id:whole:0 supplier_name:text:200 contact_email:text:200 phone:text:50'),
    (4, 'stg_products', 'product_id:whole:0 product_name:text:200 category_id:whole:0 supplier_id:whole:0 '
        || 'price:money:12 cost:money:12 stock_quantity:whole:0 created_date:date:0'),
    (5, 'stg_customers', 'customer_id:whole:0 first_name:text:100 last_name:text:100 email:text:200 '
        || 'phone:text:50 birth_date:date:0 gender:text:1 city:text:150 state:text:2 region_id:whole:0 '
        || 'registration_date:date:0 customer_segment:text:50'),
    (6, 'stg_orders', 'order_id:whole:0 customer_id:whole:0 order_date:date:0 status:text:50 '
        || 'channel:text:50 total_amount:money:14 shipping_cost:money:10'),
    (7, 'stg_order_items', 'item_id:whole:0 order_id:whole:0 product_id:whole:0 quantity:whole:0 '
        || 'unit_price:money:12 total_price:money:14')
) AS layouts (turn, table_name, layout)
