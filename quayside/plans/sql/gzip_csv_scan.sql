SELECT file_name, file_name LIKE '%.gz' AS compressed, count(line_text) AS records,
       CAST(coalesce(sum(strlen(line_text)), 0) AS BIGINT) AS record_bytes
FROM landed_files LEFT JOIN landed_records USING (file_name)
GROUP BY file_name
