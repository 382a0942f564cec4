-- Quotients are cut off after two more places than are kept, which leaves their rounding exact.
WITH sizes AS (
    SELECT company_size_bracket, count(*) AS n, sum(cycle) AS days,
           (sum(arr_value) FILTER (is_won) * 100)::HUGEINT AS won_cents
    FROM ${joined_deals} WHERE cycle IS NOT NULL GROUP BY ALL
)
SELECT company_size_bracket, n AS closed_deals,
       round((days * 1000 // n)::DECIMAL(30, 0) * 0.001, 1)::DOUBLE AS avg_days_to_close,
       round((won_cents * n // nullif(days, 0))::DECIMAL(30, 0) * 0.01)::BIGINT AS velocity_eur_per_day
FROM sizes
