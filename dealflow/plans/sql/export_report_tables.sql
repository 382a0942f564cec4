WITH lines (report, row_position, label, detail, figure) AS (
    SELECT 'sales_velocity',
           row_number() OVER (
               ORDER BY company_size_bracket,
                        list_position(['Discovery', 'Qualification', 'Proposal', 'Negotiation'], open_stage) NULLS LAST,
                        open_stage NULLS LAST),
           company_size_bracket, open_stage, velocity_eur_per_day::DOUBLE
    FROM ${sales_velocity}
    UNION ALL
    SELECT 'expansion_queue', row_number() OVER (ORDER BY expansion_rank, deal_id),
           company_name, current_tier, weighted_expansion_value
    FROM ${expansion_queue}
    UNION ALL
    SELECT 'win_rate_elasticity', row_number() OVER (ORDER BY contract_tier, deal_size_bracket),
           contract_tier, deal_size_bracket, win_rate_pct
    FROM ${win_rate_elasticity}
    UNION ALL
    SELECT 'icp_score_validation', row_number() OVER (ORDER BY icp_band), icp_band, NULL, lift_vs_overall
    FROM ${icp_score_validation}
)
SELECT unnest(['parquet', 'csv']) AS file_format, * REPLACE (row_position::INT AS row_position) FROM lines
