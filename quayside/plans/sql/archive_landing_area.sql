SELECT file_name, place AS line_no,
       CASE WHEN place = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line_text,
       max(modified_at) OVER (PARTITION BY file_name) AS modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM stage_lines)
