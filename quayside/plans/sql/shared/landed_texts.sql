-- Each record's fields without their quotes: as spelled, and with null tokens turned into null.
SELECT *, [CASE WHEN field NOT IN ('', 'null', 'NULL') THEN field END FOR field IN spellings] AS texts
FROM (
    SELECT *, [CASE WHEN piece LIKE '"%' THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END
               FOR piece IN pieces] AS spellings
    FROM landed_records
)
