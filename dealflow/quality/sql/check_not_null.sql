SELECT table_name, row_id, column_name, source_id FROM ${export_cells} WHERE is_missing
