WITH valid AS (
    FROM ${quarantine_rows} WHERE is_valid
), new_accounts AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS new_id FROM ${scan_accounts}
    WHERE row_id IN (SELECT row_id FROM valid WHERE table_name = 'account_imports')
), new_deals AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS new_id FROM ${scan_deals}
    WHERE row_id IN (SELECT row_id FROM valid WHERE table_name = 'deal_imports')
)
SELECT a.new_id AS lead_id, company_name, industry, employee_count, icp_score, bdr_ai_snippet,
       a.created_at AS account_created_at, d.new_id AS deal_id, deal_stage, contract_tier, arr_value,
       win_probability, expansion_signal_score, close_date, d.created_at AS deal_created_at
FROM new_accounts a LEFT JOIN new_deals d ON d.account_id = a.lead_id
