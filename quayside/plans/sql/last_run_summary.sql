SELECT table_name, n.load_end_ts AS ultima_carga, n.load_start_ts AS run_start,
       CAST(sum(l.rows_loaded) FILTER (l.load_start_ts = n.load_start_ts) AS BIGINT)
           AS total_linhas_carregadas_execucao,
       n.status AS ultimo_status, n.error_message,
       max(l.load_end_ts) FILTER (l.status = 'LOADED') AS last_success
FROM newest_log_rows n JOIN stg_load_log l USING (table_name)
GROUP BY ALL
