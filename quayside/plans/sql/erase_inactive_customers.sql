SELECT * REPLACE (
    if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
    if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone, if(erased, NULL, birth_date) AS birth_date)
FROM (
    SELECT *, customer_id IS NOT NULL
              AND min(stg_load_ts) OVER (PARTITION BY customer_id) < TIMESTAMP '2025-01-01'
              AND NOT EXISTS (
                  SELECT 1 FROM stg_orders o WHERE o.customer_id = c.customer_id AND order_date >= DATE '2025-01-01'
              ) AS erased
    FROM stg_customers c
)
