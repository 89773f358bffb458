WITH kept AS (
    SELECT *, (city, state, region_id, customer_segment) AS tracked
    FROM stg_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, stg_load_ts ORDER BY stg_file_name DESC, stg_row_number DESC) = 1
), starts AS (
    SELECT * FROM kept
    QUALIFY lag(tracked) OVER (PARTITION BY customer_id ORDER BY stg_load_ts) IS DISTINCT FROM tracked
)
SELECT customer_id, CAST(row_number() OVER timeline AS INTEGER) AS version, city, state, region_id,
       customer_segment, stg_load_ts AS valid_from, lead(stg_load_ts) OVER timeline AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY stg_load_ts)
