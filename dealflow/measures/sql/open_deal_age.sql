SELECT contract_tier, deal_stage, count(*) AS open_deals, avg(age) AS avg_days_open
FROM ${deal_rows} WHERE close_date IS NULL GROUP BY ALL
