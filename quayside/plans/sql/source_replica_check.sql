WITH staged AS (
    SELECT file_name, stg_row_number AS record_number, s.table_name, content AS staged_content
    FROM all_staged s JOIN landed_files f ON f.file_name = s.stg_file_name AND f.table_name = s.table_name
    QUALIFY stg_load_ts = max(stg_load_ts) OVER (PARTITION BY file_name)
), in_files AS (
    SELECT file_name, record_number, r.table_name, line_no, content,
           (file_name, record_number) IN (SELECT (file_name, record_number) FROM landed_faults) AS bad
    FROM landed_records r LEFT JOIN all_typed ON stg_file_name = file_name AND stg_row_number = record_number
    WHERE file_name IN (SELECT file_name FROM staged)
)
SELECT file_name, record_number, table_name, line_no,
       CASE WHEN staged_content IS NULL THEN 'not_staged'
            WHEN line_no IS NULL THEN 'not_in_file'
            WHEN NOT bad AND content IS NOT DISTINCT FROM staged_content THEN 'same'
            ELSE 'different' END AS verdict
FROM staged FULL JOIN in_files USING (file_name, record_number, table_name)
