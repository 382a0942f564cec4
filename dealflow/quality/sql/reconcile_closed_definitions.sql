SELECT contract_tier, count(close_date) AS closed_by_date, count(*) FILTER (is_decided) AS closed_by_stage,
       count(close_date) FILTER (NOT is_decided) AS date_only, count(age) FILTER (is_decided) AS stage_only,
       sum(arr_value) FILTER (close_date IS NULL) AS open_arr_by_date,
       sum(arr_value) FILTER (NOT is_decided) AS open_arr_by_stage,
       avg(age_us) / 86400e6 AS avg_exact_age, avg(age) AS avg_calendar_age
FROM ${deal_rows} GROUP BY ALL
