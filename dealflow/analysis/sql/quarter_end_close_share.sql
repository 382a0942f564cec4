SELECT quarter_end, count(*) AS closed_deals, count(*) FILTER (quarter_end - close_date <= 6) AS final_week_deals,
       avg((quarter_end - close_date <= 6)::INT) AS final_week_share
FROM (SELECT close_date, (date_trunc('quarter', close_date) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end FROM deals)
WHERE close_date IS NOT NULL
GROUP BY ROLLUP (quarter_end) HAVING count(*) > 0
