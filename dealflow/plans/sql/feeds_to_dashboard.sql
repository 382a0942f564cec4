WITH final_accounts AS (
    FROM ${append_accounts} ANTI JOIN account_deletions USING (lead_id)
), final_deals AS (
    SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM ${merge_deal_updates}
)
SELECT lead_id, account.company_name, industry, employee_count, icp_score, created_at,
       summary.* EXCLUDE (lead_id, company_name)
FROM final_accounts AS account
JOIN (WITH accounts AS (FROM final_accounts), deals AS (FROM final_deals) FROM ${account_summary}) AS summary
USING (lead_id)
