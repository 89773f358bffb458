SELECT * FROM typed_products WHERE stg_file_name IN (SELECT file_name FROM accepted_files)
