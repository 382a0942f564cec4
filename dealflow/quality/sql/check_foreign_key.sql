SELECT row_id, deal_id, account_id
FROM deal_imports
WHERE account_id IS NOT NULL AND NOT EXISTS (FROM account_imports WHERE lead_id = account_id)
