SELECT table_name AS tabela, count(stg_row_number) AS linhas
FROM source_layouts LEFT JOIN all_staged USING (table_name)
GROUP BY table_name
