WITH parts AS (
    SELECT folder, table_name,
           unnest(regexp_extract(file_name, '\.csv\.([0-9a-f]+-)?0*([1-9][0-9]*)(?:\.gz)?$', ['export', 'number']))
    FROM landed_files WHERE table_name IS NOT NULL
), series AS (
    SELECT folder, table_name, count(*) AS sent, max(TRY_CAST(number AS HUGEINT)) AS last_number,
           coalesce(last_number, 0) - count(DISTINCT nullif(number, '')) AS missing
    FROM parts GROUP BY folder, table_name, export
), expected AS (
    SELECT DISTINCT folder, unnest((SELECT list(table_name) FROM source_layouts)) AS table_name FROM parts
)
SELECT folder, table_name, CAST(coalesce(sum(sent), 0) AS BIGINT) AS files,
       CAST(max(last_number) AS DECIMAL(38, 0)) AS last_part,
       CAST(coalesce(sum(missing), 0) AS DECIMAL(38, 0)) AS missing_parts,
       CASE WHEN files = 0 THEN 'absent' WHEN missing_parts > 0 THEN 'has_gaps' ELSE 'present' END AS verdict
FROM expected LEFT JOIN series USING (folder, table_name)
GROUP BY folder, table_name
