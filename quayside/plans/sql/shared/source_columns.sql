SELECT table_name, CAST(position AS INTEGER) AS position, split_part(entry, ':', 1) AS column_name,
       split_part(entry, ':', 2) AS kind, CAST(split_part(entry, ':', 3) AS INTEGER) AS size
FROM source_layouts, unnest(string_split(layout, ' ')) WITH ORDINALITY AS entries (entry, position)
