SELECT row_number() OVER (ORDER BY stg_load_ts, stg_file_name, stg_row_number) AS row_id,
       item_id, stg_file_name, stg_row_number, stg_load_ts
FROM stg_order_items
