SELECT * FROM stg_order_items QUALIFY stg_load_ts = max(stg_load_ts) OVER (PARTITION BY stg_file_name)
