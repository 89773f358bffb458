SELECT table_name, id_before + 1 AS first_missing, entity_id - 1 AS last_missing
FROM (
    SELECT table_name, entity_id, lag(entity_id) OVER (PARTITION BY table_name ORDER BY entity_id) AS id_before
    FROM all_staged WHERE entity_id IS NOT NULL
)
WHERE CAST(entity_id AS HUGEINT) - id_before > 1
