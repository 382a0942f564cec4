SELECT count(*) AS won_deals, count(*) FILTER (expansion_signal_score > 80) AS high_intent_deals,
       avg((expansion_signal_score > 80)::INT) AS intent_share
FROM ${deal_rows} WHERE is_won AND contract_tier IN ('Starter', 'Growth')
