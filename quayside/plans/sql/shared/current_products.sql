SELECT * FROM stg_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
