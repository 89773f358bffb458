SELECT file_name, table_name, records,
       first_value(file_name) OVER (PARTITION BY table_name, content ORDER BY modified_at, file_name)
           AS original_file,
       original_file <> file_name AS is_copy
FROM (
    SELECT file_name, count(*) AS records, string_agg(line_text, chr(10) ORDER BY line_no) AS content
    FROM landed_records GROUP BY file_name
)
JOIN landed_files USING (file_name)
WHERE table_name IS NOT NULL
