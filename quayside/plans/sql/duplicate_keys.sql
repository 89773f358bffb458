SELECT table_name, entity_id, count(*) AS copies, count(DISTINCT content) AS versions,
       count(DISTINCT stg_file_name) AS files, min(stg_load_ts) AS first_load, max(stg_load_ts) AS last_load
FROM all_staged
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
