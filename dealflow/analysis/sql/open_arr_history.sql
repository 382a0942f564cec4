WITH snapshots AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS snapshot_date,
           contract_tier
    FROM (SELECT DISTINCT contract_tier FROM deals)
)
SELECT snapshot_date, s.contract_tier, count(deal_id) AS open_deals, coalesce(sum(arr_value), 0) AS open_arr,
       avg(snapshot_date - created_on) AS avg_days_open
FROM snapshots s
LEFT JOIN ${deal_rows} d
    ON d.contract_tier = s.contract_tier AND created_on <= snapshot_date
   AND coalesce(close_date, DATE '9999-12-31') > snapshot_date
GROUP BY ALL
