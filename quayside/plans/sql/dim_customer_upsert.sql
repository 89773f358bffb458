SELECT c.* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts), region_name, first_load, last_load,
       row_number() OVER (ORDER BY first_load >= TIMESTAMP '2025-07-01', customer_id) AS customer_key
FROM current_customers c
JOIN (
    SELECT customer_id, min(stg_load_ts) AS first_load, max(stg_load_ts) AS last_load
    FROM stg_customers GROUP BY ALL
) USING (customer_id)
LEFT JOIN current_regions USING (region_id)
