SELECT industry, date_trunc('month', created_on)::DATE AS created_month,
       count(*) FILTER (is_decided) AS closed_deals, count(*) FILTER (is_won) AS won,
       coalesce(avg(is_won::INT) FILTER (is_decided), 0) AS win_rate
FROM ${joined_deals} GROUP BY ALL
