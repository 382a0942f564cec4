WITH chosen AS (
    FROM ${joined_deals} WHERE employee_count > 50 AND contract_tier IN ('Growth', 'Scale')
), stages AS (
    SELECT industry, deal_stage, sum(weighted) AS weighted_arr, avg(cycle) AS avg_days_to_close,
           avg(age) AS avg_days_open, avg(expansion_signal_score) FILTER (is_won) AS readiness_index,
           coalesce(avg(is_won::INT) FILTER (is_decided), 0) AS win_rate
    FROM chosen GROUP BY ALL
), industries AS (
    SELECT industry, sum(arr_value) FILTER (is_won) AS won_arr, sum(arr_value) FILTER (NOT is_decided) AS open_arr,
           count(DISTINCT lead_id) FILTER (is_won AND icp_score >= 75) AS converted
    FROM chosen GROUP BY ALL
), prospects AS (
    SELECT industry, count(*) AS high_fit FROM accounts WHERE employee_count > 50 AND icp_score >= 75 GROUP BY ALL
)
SELECT stages.*, won_arr, open_arr, coalesce(converted / high_fit, 0) AS icp_conversion
FROM stages JOIN industries USING (industry) LEFT JOIN prospects USING (industry)
