SELECT f.file_name, f.modified_at, f.table_name, h.load_time AS loaded_at, h.row_count AS recorded_rows,
       CASE WHEN h.load_time IS NOT NULL THEN coalesce(s.found, 0) END AS staged_rows,
       CASE WHEN f.table_name IS NULL THEN 'unmatched' WHEN h.load_time IS NULL THEN 'pending'
            WHEN h.row_count = staged_rows THEN 'complete' ELSE 'incomplete' END AS verdict
FROM landed_files f
LEFT JOIN copy_history h
    ON h.status = 'LOADED' AND h.table_name = f.table_name
    AND h.file_name = f.file_name AND h.file_modified = f.modified_at
LEFT JOIN (SELECT table_name, stg_file_name, stg_load_ts, count(*) AS found FROM all_staged GROUP BY ALL) s
    ON s.table_name = f.table_name AND s.stg_file_name = f.file_name AND s.stg_load_ts = h.load_time
QUALIFY row_number() OVER (PARTITION BY f.file_name ORDER BY h.load_time DESC, h.row_count DESC NULLS LAST) = 1
