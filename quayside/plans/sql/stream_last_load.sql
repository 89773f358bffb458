SELECT l.*, n.status AS newest_status FROM last_loads l JOIN newest_log_rows n USING (table_name)
