WITH wins AS (
    SELECT *, date_trunc('quarter', close_date)::DATE AS quarter_start,
           row_number() OVER (PARTITION BY account_id ORDER BY close_date, deal_id) = 1 AS is_new
    FROM ${deal_rows} WHERE is_won AND close_date IS NOT NULL
)
SELECT quarter_start, contract_tier, count(*) FILTER (is_new) AS new_deals,
       count(*) FILTER (NOT is_new) AS expansion_deals, coalesce(sum(arr_value) FILTER (is_new), 0) AS new_arr,
       coalesce(sum(arr_value) FILTER (NOT is_new), 0) AS expansion_arr,
       sum(sum(arr_value)) OVER (PARTITION BY contract_tier ORDER BY quarter_start) AS cumulative_arr
FROM wins GROUP BY quarter_start, contract_tier
