-- The files that the history leaves pending, and whether their load succeeds.
SELECT *, sum(bad_records) OVER (PARTITION BY folder, table_name) = 0 AS clean FROM checked_files WHERE pending
