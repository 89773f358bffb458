WITH children AS (
    SELECT table_name, column_name, CAST(content[position] AS BIGINT) AS parent_id, stg_load_ts
    FROM all_staged JOIN (FROM source_columns WHERE position > 1 AND suffix(column_name, '_id')) USING (table_name)
), parents AS (
    SELECT column_name, entity_id AS parent_id, min(stg_load_ts) AS parent_first_load
    FROM all_staged JOIN source_columns USING (table_name) WHERE position = 1 GROUP BY ALL
)
SELECT table_name, column_name, parent_id, count(*) AS orphan_rows, min(stg_load_ts) AS first_orphan_load,
       parent_first_load
FROM children LEFT JOIN parents USING (column_name, parent_id)
WHERE parent_id IS NOT NULL AND (parent_first_load <= stg_load_ts) IS NOT TRUE
GROUP BY ALL
