SELECT * FROM stg_suppliers
WHERE supplier_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY supplier_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
