WITH outcomes AS (
    SELECT deal_id, (deal_stage = 'Closed Won')::INT AS outcome, arr_value AS final_arr
    FROM ${merge_deal_updates} WHERE deal_stage IN ('Closed Won', 'Closed Lost')
)
SELECT contract_tier, deal_stage, count(*) AS open_deals, count(outcome) AS decided_deals,
       count(*) FILTER (outcome = 1) AS won, coalesce(sum(weighted) FILTER (outcome IS NOT NULL), 0) AS forecast_arr,
       coalesce(sum(final_arr) FILTER (outcome = 1), 0) AS actual_arr,
       avg(pow(win_probability - outcome, 2)) AS brier_score
FROM ${deal_rows} LEFT JOIN outcomes USING (deal_id) WHERE NOT is_decided GROUP BY ALL
