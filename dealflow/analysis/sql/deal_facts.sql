SELECT deal_id, account_id, company_size_bracket, icp_band, deal_size_bracket, cycle::INT AS cycle_days,
       (date_trunc('quarter', close_date) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       (quarter_end - close_date)::INT AS days_to_quarter_end, age::INT AS age_days, age_us / 86400e6 AS exact_age_days
FROM ${joined_deals}
