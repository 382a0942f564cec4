SELECT rank() OVER (ORDER BY weighted_value DESC) AS expansion_rank, deal_id, company_name, industry,
       contract_tier AS current_tier, round(arr_value)::BIGINT AS current_arr,
       expansion_signal_score AS health_score, round(gap)::BIGINT AS arr_expansion_potential,
       round(weighted_value)::BIGINT AS weighted_expansion_value, close_date AS customer_since
FROM ${upsell_candidates}
ORDER BY weighted_value DESC, deal_id
LIMIT 25
