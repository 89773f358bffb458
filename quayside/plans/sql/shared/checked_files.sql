-- The files that belong to a table, with their counts and whether the history leaves them pending.
SELECT f.*,
       (SELECT count(*) FROM landed_records r WHERE r.file_name = f.file_name) AS records,
       (SELECT count(DISTINCT record_number) FROM landed_faults b WHERE b.file_name = f.file_name) AS bad_records,
       NOT EXISTS (
           SELECT 1 FROM copy_history h
           WHERE h.status = 'LOADED' AND h.table_name = f.table_name
             AND h.file_name = f.file_name AND h.file_modified = f.modified_at
       ) AS pending
FROM landed_files f
WHERE table_name IS NOT NULL
