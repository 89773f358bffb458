SELECT * FROM stg_orders
UNION ALL BY NAME
SELECT * FROM typed_orders WHERE stg_file_name IN (SELECT file_name FROM tried_files WHERE clean)
