SELECT table_name, stg_file_name, count(*) AS staged_rows, min(entity_id) AS least_id, max(entity_id) AS greatest_id
FROM all_typed
WHERE stg_file_name IN (SELECT file_name FROM accepted_files)
GROUP BY ALL
