SELECT company_size_bracket, deal_stage AS open_stage, count(*) AS open_deals,
       round((sum(age_us) // count(*) // 86400000)::DECIMAL(30, 0) * 0.001, 1)::DOUBLE AS avg_days_open
FROM ${joined_deals} WHERE cycle IS NULL GROUP BY ALL
