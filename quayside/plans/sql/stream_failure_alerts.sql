SELECT table_name, window_start, window_start + INTERVAL 2 HOUR AS window_end, count(*) AS attempts,
       count(*) FILTER (failed) AS failed_attempts, max(load_end_ts) FILTER (failed) AS last_failure
FROM (
    SELECT *, status IS DISTINCT FROM 'LOADED' AS failed,
           time_bucket(INTERVAL 30 MINUTE, load_end_ts) - to_minutes(unnest([0, 30, 60, 90])) AS window_start
    FROM stg_load_log
)
GROUP BY table_name, window_start
HAVING failed_attempts >= 2
