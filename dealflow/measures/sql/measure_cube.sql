SELECT industry, company_size_bracket, contract_tier, created_quarter,
       count(*) AS deal_count, count(DISTINCT lead_id) AS account_count, sum(weighted) AS weighted_arr,
       sum(arr_value) FILTER (is_won) AS won_arr, sum(arr_value) FILTER (NOT is_decided) AS open_arr,
       coalesce(avg(is_won::INT) FILTER (is_decided), 0) AS win_rate
FROM (SELECT *, date_trunc('quarter', created_on)::DATE AS created_quarter FROM ${joined_deals})
GROUP BY CUBE (industry, company_size_bracket, contract_tier, created_quarter)
HAVING count(*) > 0
