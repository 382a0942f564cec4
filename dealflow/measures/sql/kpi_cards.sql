SELECT sum(weighted) AS weighted_arr, coalesce(avg(is_won::INT) FILTER (is_decided), 0) AS win_rate,
       avg(cycle) AS avg_days_to_close, avg(age) AS avg_days_open,
       sum(arr_value) FILTER (is_won) AS won_arr, sum(arr_value) FILTER (NOT is_decided) AS open_arr
FROM ${deal_rows}
