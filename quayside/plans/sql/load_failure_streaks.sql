SELECT table_name, file_name, min(load_time) AS first_failed, max(load_time) AS last_failed,
       count(*) AS attempts, recovered_at
FROM (
    SELECT *, min(if(succeeded, load_time, NULL))
                  OVER (PARTITION BY table_name, file_name ORDER BY load_time DESC) AS recovered_at
    FROM (
        SELECT table_name, file_name, load_time, count(*) FILTER (status = 'LOADED') > 0 AS succeeded
        FROM copy_history GROUP BY ALL
    )
)
WHERE NOT succeeded
GROUP BY ALL
