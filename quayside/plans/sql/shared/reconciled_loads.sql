-- Each load of a file that the history or the staged rows know of, with both row counts.
SELECT table_name, file_name, load_time, recorded_rows, coalesce(found, 0) AS staged_rows, last_row_number,
       CASE WHEN entries IS NULL THEN 'unrecorded' WHEN recorded_rows = staged_rows THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM (
    SELECT table_name, file_name, load_time, max(row_count) AS recorded_rows, count(*) AS entries
    FROM copy_history JOIN source_layouts USING (table_name) WHERE status = 'LOADED' GROUP BY ALL
)
FULL JOIN (
    SELECT table_name, stg_file_name AS file_name, stg_load_ts AS load_time,
           count(*) AS found, max(stg_row_number) AS last_row_number
    FROM all_staged GROUP BY ALL
) USING (table_name, file_name, load_time)
