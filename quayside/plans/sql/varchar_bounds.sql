SELECT table_name, column_name, size AS char_limit, CAST(max(length(text)) AS INTEGER) AS longest,
       count(*) FILTER (length(text) = size) AS at_limit, count(*) FILTER (length(text) > size) AS over_limit
FROM landed_cells
WHERE kind = 'text'
GROUP BY ALL
