WITH merged AS (FROM ${merge_deal_updates})
FROM (
    WITH deals AS (FROM merged)
    SELECT rank() OVER (ORDER BY weighted_value DESC) AS expansion_rank, deal_id, company_name, weighted_value
    FROM ${upsell_candidates} ORDER BY weighted_value DESC, deal_id LIMIT 25
)
