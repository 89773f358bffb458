SELECT file_name, record_number, line_no FROM landed_records
