SELECT * FROM typed_regions WHERE stg_file_name IN (SELECT file_name FROM accepted_files)
