SELECT file_name, table_name, modified_at,
       CASE WHEN table_name IS NULL THEN 'unmatched'
            WHEN count(*) FILTER (status = 'LOADED' AND file_modified = modified_at) > 0 THEN 'loaded'
            WHEN count(*) FILTER (status = 'LOADED') > 0 THEN 'changed'
            WHEN count(load_time) > 0 THEN 'retry'
            ELSE 'new' END AS state,
       state NOT IN ('unmatched', 'loaded') AS pending, max(load_time) AS last_attempt
FROM landed_files LEFT JOIN copy_history USING (file_name, table_name)
GROUP BY file_name, table_name, modified_at
