SELECT contract_tier,
       avg(is_won::INT) FILTER (deal_size_bracket LIKE '1%') AS under_25k,
       avg(is_won::INT) FILTER (deal_size_bracket LIKE '2%') AS from_25k_to_75k,
       avg(is_won::INT) FILTER (deal_size_bracket LIKE '3%') AS from_75k_to_150k,
       avg(is_won::INT) FILTER (deal_size_bracket LIKE '4%') AS from_150k
FROM ${deal_rows} WHERE is_decided GROUP BY ALL
