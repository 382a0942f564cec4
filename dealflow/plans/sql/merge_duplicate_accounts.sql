WITH copies AS (SELECT lead_id, survivor_id FROM ${duplicate_accounts} WHERE lead_id <> survivor_id)
SELECT 'deals' AS table_name, deal_id AS row_key, coalesce(survivor_id, account_id) AS lead_id, arr_value
FROM deals LEFT JOIN copies ON copies.lead_id = account_id
UNION ALL
SELECT 'accounts', lead_id, lead_id, NULL FROM accounts ANTI JOIN copies USING (lead_id)
