-- The files that load when there is no history.
SELECT * FROM checked_files QUALIFY sum(bad_records) OVER (PARTITION BY folder, table_name) = 0
