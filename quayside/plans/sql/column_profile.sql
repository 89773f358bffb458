WITH cells AS (
    SELECT table_name, column_name, stg_row_number, content[position] AS value,
           if(kind = 'text', CAST(length(value) AS INTEGER), NULL) AS characters,
           if(kind IN ('whole', 'money'), TRY_CAST(value AS DECIMAL(21, 2)), 0) AS magnitude
    FROM source_columns LEFT JOIN all_staged USING (table_name)
)
SELECT table_name, column_name, count(stg_row_number) AS total_rows,
       count(stg_row_number) - count(value) AS null_rows, count(DISTINCT value) AS distinct_values,
       first(value ORDER BY magnitude, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY magnitude, value) FILTER (value IS NOT NULL) AS max_value,
       max(characters) AS max_length
FROM cells
GROUP BY ALL
