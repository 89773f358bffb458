SELECT * FROM stg_order_items
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
