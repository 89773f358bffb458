SELECT table_name, file_name, record_number, line_text FROM landed_records WHERE table_name IS NOT NULL
