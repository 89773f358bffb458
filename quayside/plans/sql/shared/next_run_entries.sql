-- What the next recurring run logs, apart from the ids. Of the error message it only says whether there is one.
SELECT file_name, table_name, folder AS stage_path,
       CASE WHEN clean THEN records ELSE 0 END AS rows_loaded, records AS rows_parsed,
       CASE WHEN clean THEN 'LOADED' ELSE 'FAILED' END AS status, NOT clean AS error_message,
       TIMESTAMP '2026-01-01' AS load_start_ts, TIMESTAMP '2026-01-01' AS load_end_ts
FROM tried_files f
WHERE NOT EXISTS (SELECT 1 FROM tried_files e WHERE e.folder = f.folder AND e.turn < f.turn AND NOT e.clean)
