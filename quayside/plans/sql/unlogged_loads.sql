SELECT DISTINCT table_name, file_name, stage_location, load_time, status, row_count
FROM copy_history h
WHERE NOT EXISTS (
    SELECT 1 FROM stg_load_log l
    WHERE l.table_name = h.table_name AND l.stage_path IS NOT DISTINCT FROM h.stage_location
      AND h.load_time BETWEEN l.load_start_ts AND l.load_end_ts
)
