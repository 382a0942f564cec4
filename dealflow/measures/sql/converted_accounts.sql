SELECT lead_id, company_name, industry, icp_score
FROM accounts
WHERE icp_score >= 75 AND EXISTS (FROM deals WHERE account_id = lead_id AND deal_stage = 'Closed Won')
