WITH purchases AS (
    SELECT customer_id, order_date,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
