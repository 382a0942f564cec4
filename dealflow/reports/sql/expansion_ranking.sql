SELECT deal_id, account_id, industry, weighted_value,
       rank() OVER (ORDER BY weighted_value DESC) AS overall_rank,
       rank() OVER (PARTITION BY industry ORDER BY weighted_value DESC) AS industry_rank,
       row_number() OVER (PARTITION BY account_id ORDER BY weighted_value DESC, deal_id) = 1 AS best_of_account
FROM ${upsell_candidates}
