SELECT icp_band, contract_tier, count(*) FILTER (NOT is_decided) AS open_deals,
       sum(arr_value) FILTER (NOT is_decided) AS open_arr
FROM ${joined_deals} GROUP BY ALL
