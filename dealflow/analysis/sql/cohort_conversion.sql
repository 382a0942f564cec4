SELECT date_trunc('month', account_created_at)::DATE AS cohort_month, icp_band, count(*) AS account_count,
       count(*) FILTER (won_deals + lost_deals + open_deals > 0) AS with_deal,
       count(*) FILTER (won_deals > 0) AS converted,
       count(*) FILTER (customer_since - account_created_at::DATE <= 90) AS converted_90d,
       count(*) FILTER (customer_since - account_created_at::DATE <= 180) AS converted_180d,
       sum(won_arr) AS won_arr, avg((won_deals > 0)::INT) AS conversion_rate
FROM ${account_rows} JOIN ${account_summary} USING (lead_id) GROUP BY ALL
