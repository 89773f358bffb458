SELECT file_name, regexp_replace(file_name, '/?[^/]*$', '') AS folder, table_name, turn, modified_at
FROM (SELECT file_name, max(modified_at) AS modified_at FROM stage_lines GROUP BY file_name)
LEFT JOIN source_layouts ON starts_with(string_split(file_name, '/')[-1], table_name[5:] || '.csv')
