WITH cells AS (
    SELECT contract_tier, deal_size_bracket, count(*) AS n, count(*) FILTER (is_won) AS w,
           (sum(arr_value) FILTER (is_won) * 100)::HUGEINT AS won_cents
    FROM ${deal_rows} WHERE is_decided GROUP BY ALL
), tiers AS (
    SELECT contract_tier, sum(n) AS tier_n, sum(w) AS tier_w FROM cells GROUP BY ALL
)
SELECT contract_tier, deal_size_bracket, n AS closed_deals, w AS won, n - w AS lost,
       round((w * 10000 // n) * 0.01, 1)::DOUBLE AS win_rate_pct,
       round((won_cents // nullif(w, 0))::BIGINT * 0.01)::BIGINT AS avg_won_arr,
       round(((w * tier_n - tier_w * n) * 10000 // (n * tier_n))::BIGINT * 0.01, 1)::DOUBLE
           AS win_rate_vs_tier_avg_pp
FROM cells JOIN tiers USING (contract_tier)
