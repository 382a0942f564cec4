WITH queue AS (FROM ${expansion_queue}),
     elasticity AS (FROM ${win_rate_elasticity}),
     bands AS (FROM ${icp_score_validation})
FROM (VALUES
    ('accounts', (SELECT count(*)::VARCHAR FROM accounts)),
    ('deals', (SELECT count(*)::VARCHAR FROM deals)),
    ('total_arr', (SELECT sum(arr_value)::VARCHAR FROM deals)),
    ('open_deals', (SELECT count(*)::VARCHAR FROM deals WHERE close_date IS NULL)),
    ('velocity_rows', (SELECT count(*)::VARCHAR FROM ${sales_velocity})),
    ('expansion_rows', (SELECT count(*)::VARCHAR FROM queue)),
    ('top_company', (SELECT company_name FROM queue ORDER BY expansion_rank, deal_id LIMIT 1)),
    ('top_weighted_value', (SELECT max(weighted_expansion_value)::VARCHAR FROM queue)),
    ('elasticity_rows', (SELECT count(*)::VARCHAR FROM elasticity)),
    ('enterprise_win_rate', (SELECT arg_min(printf('%.1f', win_rate_pct), deal_size_bracket)
                             FROM elasticity WHERE contract_tier = 'Enterprise')),
    ('icp_rows', (SELECT count(*)::VARCHAR FROM bands)),
    ('icp_win_rates', (SELECT string_agg(printf('%.1f', win_rate_pct), ',' ORDER BY icp_band) FROM bands))
) AS fingerprints (label, value)
