SELECT * FROM stg_regions
WHERE region_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
