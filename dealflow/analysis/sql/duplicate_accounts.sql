SELECT lead_id, company_key, count(*) OVER (PARTITION BY company_key) AS group_size,
       first_value(lead_id) OVER (PARTITION BY company_key ORDER BY account_created_at, lead_id) AS survivor_id,
       if(lead_id = survivor_id, 0, won_deals + lost_deals + open_deals) AS deals_to_move
FROM ${account_rows} JOIN ${account_summary} USING (lead_id)
WHERE company_key IS NOT NULL
QUALIFY group_size > 1
