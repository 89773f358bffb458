SELECT file_name, table_name, CAST(len(found) AS INTEGER) AS header_fields,
       CAST([place FOR place IN range(1, len(found) + 2)
             IF found[place] IS DISTINCT FROM expected[place]][1] AS INTEGER) AS first_mismatch,
       CASE WHEN found = expected THEN 'ok'
            WHEN found[:len(expected)] = expected THEN 'extra_columns'
            WHEN expected[:len(found)] = found THEN 'missing_columns'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'unrecognized' END AS verdict
FROM (
    SELECT file_name,
           string_split(translate(regexp_replace(arg_min(line_text, line_no), '[" \r\x{FEFF}]', '', 'g'),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',') AS found
    FROM stage_lines GROUP BY file_name
)
JOIN landed_files USING (file_name)
JOIN (SELECT table_name, list(column_name ORDER BY position) AS expected FROM source_columns GROUP BY ALL)
USING (table_name)
