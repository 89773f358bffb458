WITH log AS (
    SELECT *, CAST(load_end_ts AS DATE) AS load_day FROM stg_load_log
), calendar AS (
    SELECT table_name,
           CAST(unnest(generate_series(min(load_day), (SELECT max(load_day) FROM log), INTERVAL 1 DAY)) AS DATE)
               AS load_day
    FROM log GROUP BY table_name
)
SELECT c.table_name, c.load_day, count(DISTINCT load_start_ts) AS runs, count(log_id) AS attempts,
       count(log_id) FILTER (status IS DISTINCT FROM 'LOADED') AS failed_attempts,
       CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_loaded,
       CAST(c.load_day - (
           SELECT max(s.load_day) FROM log s
           WHERE s.table_name = c.table_name AND s.status = 'LOADED' AND s.load_day <= c.load_day
       ) AS INTEGER) AS days_since_success
FROM calendar c LEFT JOIN log USING (table_name, load_day)
GROUP BY c.table_name, c.load_day
