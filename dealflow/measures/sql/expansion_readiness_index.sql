SELECT industry, company_size_bracket,
       count(*) FILTER (is_won AND contract_tier <> 'Enterprise') AS upgradeable_deals,
       avg(expansion_signal_score) FILTER (is_won AND contract_tier <> 'Enterprise') AS readiness_index,
       readiness_index > 60 AS healthy
FROM ${joined_deals} GROUP BY industry, company_size_bracket
