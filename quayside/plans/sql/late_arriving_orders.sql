SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       count(*) FILTER (days > 7) AS late_orders,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(days) AS max_lag
FROM (
    SELECT order_date, CAST(CAST(stg_load_ts AS DATE) - order_date AS INTEGER) AS days
    FROM stg_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stg_load_ts, stg_file_name, stg_row_number) = 1
)
WHERE order_date IS NOT NULL
GROUP BY order_month
