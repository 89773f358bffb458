-- One row per source column of each well-formed record, with its converted value or its fault.
SELECT *,
       CASE WHEN text IS NULL THEN NULL
            WHEN kind = 'text' AND length(text) > size THEN 'length'
            WHEN kind = 'text' AND contains(text, chr(65533)) THEN 'encoding'
            WHEN kind = 'date' AND as_date IS NULL THEN 'date'
            WHEN kind IN ('whole', 'money') AND as_number IS NULL THEN 'number'
       END AS reason
FROM (
    SELECT file_name, table_name, record_number, position, column_name, kind, size,
           spellings[position] AS spelling,
           texts[position] AS text,
           CASE WHEN kind IN ('whole', 'money') AND regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_replace(text, '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(30, 3)) END AS exact,
           CASE WHEN kind = 'whole' THEN CAST(TRY_CAST(round(exact, 0) AS BIGINT) AS DECIMAL(21, 2))
                WHEN kind = 'money' AND abs(round(exact, 2)) < TRY_CAST(10 ** (size - 2) AS BIGINT)
                THEN CAST(round(exact, 2) AS DECIMAL(21, 2)) END AS as_number,
           CASE WHEN kind = 'date' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                THEN TRY_CAST(text AS DATE) END AS as_date
    FROM landed_texts JOIN source_columns USING (table_name)
    WHERE pieces IS NOT NULL
)
