SELECT order_id, min(stg_load_ts) FILTER (step = 1) AS processing_at,
       min(stg_load_ts) FILTER (step = 2) AS shipped_at, min(stg_load_ts) FILTER (step = 3) AS delivered_at,
       count(*) FILTER (step < furthest) > 0 AS went_back
FROM (
    SELECT *, list_position(['Processando', 'Enviado', 'Entregue'], status) AS step,
           max(step) OVER (PARTITION BY order_id ORDER BY stg_load_ts, stg_file_name, stg_row_number) AS furthest
    FROM stg_orders WHERE order_id IS NOT NULL
)
GROUP BY order_id
