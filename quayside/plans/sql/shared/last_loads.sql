SELECT table_name, max(load_end_ts) AS ultima_carga,
       CAST(sum(rows_loaded) AS BIGINT) AS total_linhas_carregadas_execucao, max(status) AS ultimo_status
FROM stg_load_log
GROUP BY ALL
