SELECT table_name AS tabela, CAST(coalesce(sum(records), 0) AS BIGINT) AS linhas
FROM source_layouts LEFT JOIN accepted_files USING (table_name)
GROUP BY table_name
