SELECT * FROM typed_suppliers WHERE stg_file_name IN (SELECT file_name FROM accepted_files)
