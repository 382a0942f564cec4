WITH companies AS (
    SELECT company_key, count(*) AS n, min(lead_id) AS first_lead_id, sum(won_arr) AS arr,
           sum(won_deals) AS wins, sum(open_deals) AS running
    FROM ${account_rows} JOIN ${account_summary} USING (lead_id) GROUP BY ALL
)
SELECT event_id, coalesce(n, 0) AS matched_accounts, first_lead_id, coalesce(arr, 0) AS won_arr,
       CASE WHEN wins > 0 THEN 'customer' WHEN running > 0 THEN 'open_deal' WHEN n > 0 THEN 'known' ELSE 'new' END
           AS relationship
FROM ${lead_rows} LEFT JOIN companies ON company_key = regexp_replace(trim(lower(company), ' '), ' +', ' ', 'g')
