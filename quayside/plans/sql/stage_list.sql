SELECT name, strlen(content) AS size, last_modified, md5(content) AS md5
FROM (
    SELECT file_name AS name, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content,
           date_trunc('second', max(modified_at)) AS last_modified
    FROM stage_lines GROUP BY file_name
)
