SELECT TIMESTAMP '2026-10-05' AS logged_at, contact_id, company_name, industry, employee_range, icp_score,
       bdr_ai_snippet, lead_routing
FROM ${lead_outcomes} WHERE status = 'accepted'
