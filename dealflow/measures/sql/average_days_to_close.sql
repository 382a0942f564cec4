SELECT industry, contract_tier, count(close_date) AS closed_deals, avg(cycle) AS avg_days_to_close
FROM ${joined_deals} GROUP BY ALL
