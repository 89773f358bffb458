SELECT * FROM last_loads ORDER BY ultima_carga DESC, table_name
