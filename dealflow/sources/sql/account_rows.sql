-- Accounts with their brackets and company key.
SELECT * EXCLUDE (created_at),
       created_at AT TIME ZONE 'UTC' AS account_created_at,
       ['1. SMB (≤50)', '2. Mid-Market (51-200)', '3. Growth (201-1000)', '4. Enterprise (1000+)']
           [1 + (employee_count > 50)::INT + (employee_count > 200)::INT + (employee_count > 1000)::INT]
           AS company_size_bracket,
       ['1. <50 (disqualify)', '2. 50-74 (nurture)', '3. 75+ (BDR priority)']
           [1 + (icp_score >= 50)::INT + (icp_score >= 75)::INT] AS icp_band,
       nullif(nullif(regexp_replace(trim(lower(company_name), ' '), ' +', ' ', 'g'), ''), 'n/a') AS company_key
FROM accounts
