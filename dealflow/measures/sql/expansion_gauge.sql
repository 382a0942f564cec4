SELECT avg(expansion_signal_score) AS readiness_index, readiness_index - 60 AS readiness_gap,
       readiness_index > 60 AS readiness_healthy
FROM ${deal_rows} WHERE is_won AND contract_tier <> 'Enterprise'
