SELECT p.* EXCLUDE (stg_file_name, stg_row_number, stg_load_ts), category_name, supplier_name
FROM current_products p
LEFT JOIN current_categories USING (category_id)
LEFT JOIN current_suppliers USING (supplier_id)
