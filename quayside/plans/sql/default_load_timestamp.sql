SELECT table_name, TIMESTAMP '2026-01-01' + to_minutes(if(turn > 5, 30, 0)) AS stg_load_ts,
       CAST(sum(records) AS BIGINT) AS staged_rows
FROM accepted_files
WHERE records > 0
GROUP BY ALL
