SELECT table_name, column_name, spelling, count(*) AS fields FROM landed_cells WHERE text IS NULL GROUP BY ALL
