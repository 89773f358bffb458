SELECT * FROM stg_load_log
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY load_end_ts DESC, log_id DESC) = 1
