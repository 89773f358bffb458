SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (
    SELECT customer_id, customer_segment, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
           count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) AS spend
    FROM current_orders JOIN current_customers USING (customer_id)
    WHERE order_date < DATE '2026-01-01'
    GROUP BY ALL
)
