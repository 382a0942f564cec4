SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at), NULL::BIGINT AS event_id FROM accounts
UNION ALL
SELECT lead_id, company_name, industry, employee_count, icp_score, bdr_ai_snippet, TIMESTAMP '2026-10-05', event_id
FROM ${enrich_leads} WHERE status = 'accepted'
