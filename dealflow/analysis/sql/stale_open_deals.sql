WITH limits AS (
    SELECT industry, contract_tier, list(cycle ORDER BY cycle)[(count(*) * 9 + 9) // 10]::INT AS limit_days
    FROM ${joined_deals} WHERE cycle IS NOT NULL GROUP BY ALL
)
SELECT deal_id, industry, contract_tier, deal_stage, arr_value, age::INT AS age_days, limit_days
FROM ${joined_deals} JOIN limits USING (industry, contract_tier) WHERE age > limit_days
