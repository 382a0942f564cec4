SELECT * FROM ${closed_velocity} LEFT JOIN ${open_stage_age} USING (company_size_bracket)
