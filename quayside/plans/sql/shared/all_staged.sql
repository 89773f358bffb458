-- The rows of the seven staging tables, with their source columns as a list of text.
SELECT 'stg_regions' AS table_name, region_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_regions
UNION ALL
SELECT 'stg_categories' AS table_name, category_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_categories
UNION ALL
SELECT 'stg_suppliers' AS table_name, supplier_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_suppliers
UNION ALL
SELECT 'stg_products' AS table_name, product_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_products
UNION ALL
SELECT 'stg_customers' AS table_name, customer_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_customers
UNION ALL
SELECT 'stg_orders' AS table_name, order_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_orders
UNION ALL
SELECT 'stg_order_items' AS table_name, item_id AS entity_id, stg_file_name, stg_row_number, stg_load_ts,
       [UNPACK(CAST(COLUMNS(* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts)) AS VARCHAR))] AS content
FROM stg_order_items
