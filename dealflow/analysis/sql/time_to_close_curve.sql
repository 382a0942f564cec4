WITH observed AS (
    SELECT contract_tier, coalesce(close_date <= DATE '2026-07-01', false) AS finished,
           if(finished, cycle, DATE '2026-07-01' - created_on)::INT AS duration
    FROM ${deal_rows} WHERE duration >= 0
), steps AS (
    SELECT contract_tier, duration AS day_number,
           (SELECT count(*) FROM observed o WHERE o.contract_tier = f.contract_tier AND o.duration >= f.duration)
               AS at_risk,
           count(*) AS closed_deals
    FROM observed f WHERE finished GROUP BY contract_tier, duration
)
SELECT *, product(1 - closed_deals / at_risk) OVER (PARTITION BY contract_tier ORDER BY day_number) AS still_open
FROM steps
