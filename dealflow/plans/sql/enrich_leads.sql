WITH outcomes AS (
    FROM ${lead_outcomes}
), accepted AS (
    SELECT event_id, employee_count, icp_score, bdr_ai_snippet, lead_routing,
           (SELECT coalesce(max(lead_id), 0) FROM accounts) + row_number() OVER (ORDER BY event_id) AS lead_id
    FROM outcomes WHERE status = 'accepted'
)
FROM (SELECT event_id, contact_id, status, company_name, industry FROM outcomes) LEFT JOIN accepted USING (event_id)
