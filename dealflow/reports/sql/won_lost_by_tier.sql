SELECT contract_tier, count(*) AS closed_deals, count(*) FILTER (is_won) AS won, count(*) FILTER (is_lost) AS lost,
       round((won * 10000 // closed_deals) * 0.01, 1)::DOUBLE AS win_rate_pct,
       round(((sum(arr_value) FILTER (is_won) * 100)::HUGEINT // nullif(won, 0))::BIGINT * 0.01)::BIGINT
           AS avg_won_arr
FROM ${deal_rows} WHERE is_decided GROUP BY contract_tier
