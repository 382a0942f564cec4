SELECT lead_id, company_name, industry, employee_count, icp_score, bdr_ai_snippet, account_created_at,
       deal_id, deal_stage, contract_tier, arr_value, win_probability, expansion_signal_score, close_date,
       deal_created_at
FROM ${account_rows} LEFT JOIN ${deal_rows} ON account_id = lead_id
