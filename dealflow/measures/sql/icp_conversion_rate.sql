SELECT industry, company_size_bracket,
       count(*) FILTER (icp_score >= 75) AS high_fit_accounts,
       count(*) FILTER (lead_id IN (SELECT lead_id FROM ${converted_accounts})) AS converted_accounts,
       coalesce(converted_accounts / nullif(high_fit_accounts, 0), 0) AS conversion_rate
FROM ${account_rows} GROUP BY industry, company_size_bracket
