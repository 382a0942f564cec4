WITH bands AS (
    SELECT icp_band, count(*) AS n, count(*) FILTER (is_won) AS w FROM ${joined_deals} WHERE is_decided GROUP BY ALL
)
SELECT icp_band, n AS closed_deals, w AS won,
       round((w * 10000 // n) * 0.01, 1)::DOUBLE AS win_rate_pct,
       round((w * sum(n) OVER () * 1000 // nullif(n * sum(w) OVER (), 0))::BIGINT * 0.001, 2)::DOUBLE
           AS lift_vs_overall
FROM bands
