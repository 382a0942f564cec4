SELECT industry, contract_tier, count(*) AS deal_count, sum(weighted) AS weighted_arr
FROM ${joined_deals} GROUP BY ALL
