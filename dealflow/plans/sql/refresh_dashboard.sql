SELECT *,
       coalesce((SELECT sum(converted_accounts) / nullif(sum(high_fit_accounts), 0) FROM ${icp_conversion_rate}), 0)
           AS icp_conversion
FROM ${kpi_cards} POSITIONAL JOIN ${expansion_gauge}
