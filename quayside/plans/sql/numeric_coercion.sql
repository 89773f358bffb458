SELECT table_name, column_name, count(as_number) AS converted,
       count(as_number) FILTER (regexp_matches(text, if(kind = 'whole', '\..*[1-9]', '\..{2,}[1-9]'))) AS rounded,
       count(reason) AS rejected, min(as_number) AS least, max(as_number) AS greatest
FROM landed_cells
WHERE kind IN ('whole', 'money')
GROUP BY ALL
