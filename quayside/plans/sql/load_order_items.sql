SELECT * FROM typed_order_items WHERE stg_file_name IN (SELECT file_name FROM accepted_files)
