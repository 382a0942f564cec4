SELECT lead_id, company_name, count(*) FILTER (is_won) AS won_deals, count(*) FILTER (is_lost) AS lost_deals,
       count(*) FILTER (NOT is_decided) AS open_deals, coalesce(sum(arr_value) FILTER (is_won), 0) AS won_arr,
       coalesce(sum(arr_value) FILTER (NOT is_decided), 0) AS open_arr,
       coalesce(sum(weighted) FILTER (NOT is_decided), 0) AS weighted_open_arr,
       min(close_date) FILTER (is_won) AS customer_since,
       first(contract_tier ORDER BY close_date DESC NULLS LAST, deal_id DESC) FILTER (is_won) AS current_tier,
       first(expansion_signal_score ORDER BY close_date DESC NULLS LAST, deal_id DESC) FILTER (is_won) AS health_score
FROM accounts LEFT JOIN ${deal_rows} ON account_id = lead_id GROUP BY ALL
