WITH staged AS (
    SELECT table_name, entity_id, content AS staged_content FROM all_staged
    QUALIFY row_number() OVER (
        PARTITION BY table_name, entity_id ORDER BY stg_load_ts DESC, stg_file_name DESC, stg_row_number DESC) = 1
), sent AS (
    SELECT r.table_name, file_name, entity_id, content,
           (file_name, record_number) IN (SELECT (file_name, record_number) FROM landed_faults) AS bad
    FROM landed_records r LEFT JOIN all_typed ON stg_file_name = file_name AND stg_row_number = record_number
    WHERE file_name IN (SELECT file_name FROM tried_files)
)
SELECT table_name, file_name,
       CASE WHEN bad THEN 'bad'
            WHEN entity_id IS NULL THEN 'no_id'
            WHEN staged_content IS NULL THEN 'new'
            WHEN content IS NOT DISTINCT FROM staged_content THEN 'unchanged'
            ELSE 'changed' END AS effect,
       count(*) AS records
FROM sent LEFT JOIN staged USING (table_name, entity_id)
GROUP BY ALL
