SELECT contract_tier, deal_stage, count(*) AS deal_count, sum(arr_value) AS total_arr,
       sum(arr_value * win_probability) AS weighted_arr
FROM ${merge_deal_updates} GROUP BY ALL
