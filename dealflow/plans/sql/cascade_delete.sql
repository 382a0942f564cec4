FROM (
    SELECT 'deals' AS table_name, deal_id AS row_key, account_id AS lead_id, arr_value FROM deals
    UNION ALL
    SELECT 'accounts', lead_id, lead_id, NULL FROM accounts
) ANTI JOIN account_deletions USING (lead_id)
