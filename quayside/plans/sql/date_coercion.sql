SELECT table_name, column_name, count(as_date) AS converted, count(reason) AS rejected,
       min(as_date) AS earliest, max(as_date) AS latest
FROM landed_cells
WHERE kind = 'date'
GROUP BY ALL
