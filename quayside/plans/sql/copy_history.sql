SELECT table_name, file_name, folder AS stage_location, TIMESTAMP '2026-01-01' AS load_time,
       if(clean, records, 0) AS row_count, records AS row_parsed, if(clean, 'LOADED', 'FAILED') AS status,
       coalesce(own_error, arg_min(own_error, file_name) OVER (PARTITION BY folder)) AS first_error_message
FROM tried_files
LEFT JOIN (
    SELECT file_name,
           first(concat('bad ', reason, ' in ', file_name, ', record ', record_number, ', column ' || column_name)
                 ORDER BY record_number, column_position) AS own_error
    FROM landed_faults
    GROUP BY file_name
) USING (file_name)
WHERE table_name = 'stg_orders'
