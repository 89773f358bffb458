SELECT calendar_day,
       CAST(date_trunc('month', calendar_day) AS DATE) AS month_start,
       CAST(date_trunc('quarter', calendar_day) AS DATE) AS quarter_start,
       CAST(year(calendar_day) AS INTEGER) AS calendar_year,
       CAST(isoyear(calendar_day) AS INTEGER) AS iso_year,
       CAST(week(calendar_day) AS INTEGER) AS iso_week,
       CAST(isodow(calendar_day) AS INTEGER) AS iso_weekday,
       isodow(calendar_day) >= 6 AS is_weekend
FROM (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS calendar_day
    FROM stg_orders
)
