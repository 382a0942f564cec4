-- Deals with their outcome, size bracket and durations at the default snapshot.
SELECT * EXCLUDE (created_at),
       created_at AT TIME ZONE 'UTC' AS deal_created_at,
       deal_created_at::DATE AS created_on,
       deal_stage = 'Closed Won' AS is_won,
       deal_stage = 'Closed Lost' AS is_lost,
       is_won OR is_lost AS is_decided,
       arr_value * win_probability AS weighted,
       close_date - created_on AS cycle,
       CASE WHEN close_date IS NULL THEN DATE '2026-07-01' - created_on END AS age,
       CASE WHEN close_date IS NULL THEN epoch_us(TIMESTAMP '2026-07-01') - epoch_us(deal_created_at) END AS age_us,
       ['1. <€25K', '2. €25K-€75K', '3. €75K-€150K', '4. €150K+']
           [1 + (arr_value >= 25000)::INT + (arr_value >= 75000)::INT + (arr_value >= 150000)::INT]
           AS deal_size_bracket
FROM deals
