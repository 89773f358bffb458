-- One row per record. pieces are its fields as written, each with its comma; null if the quoting is broken.
SELECT file_name, table_name, line_no, line_text,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_number,
       CASE WHEN regexp_full_match(line_text || ',', '("([^"]|"")*",|[^",][^,]*,|,)+')
            THEN regexp_extract_all(line_text || ',', '"([^"]|"")*",|[^",][^,]*,|,') END AS pieces
FROM (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line_text
    FROM stage_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
JOIN landed_files USING (file_name)
WHERE replace(line_text, ' ', '') <> ''
