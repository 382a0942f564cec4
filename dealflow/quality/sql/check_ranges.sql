SELECT table_name, row_id, column_name, bad_value FROM ${export_cells} WHERE is_out_of_range
