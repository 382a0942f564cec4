SELECT row_id, column_name, source_id AS deal_id, bad_value FROM ${export_cells} WHERE is_disallowed
