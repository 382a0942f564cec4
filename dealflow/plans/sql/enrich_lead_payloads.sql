-- The readable payloads take the place of the polled events, and the stand-in's answers that of the saved ones.
WITH payloads AS (
    FROM ${read_lead_payloads}
), lead_events AS (
    SELECT payload_id AS event_id, contact_id,
           struct_pack(company, industry, numemployees, hs_object_source) AS properties,
           NULL::TIMESTAMPTZ AS occurred_at, NULL::TIMESTAMPTZ AS polled_at
    FROM payloads WHERE status = 'ok'
), judged AS (
    SELECT event_id AS payload_id, contact_id,
           CASE WHEN employee_count IS NULL THEN 'bad_employees'
                WHEN length(company) > 120 OR length(industry) > 60 THEN 'too_long' ELSE 'accepted' END AS verdict,
           coalesce(company, '') AS company_name, coalesce(industry, '') AS industry, employee_count, icp_score,
           'Hello.' AS bdr_ai_snippet, lead_routing
    FROM ${lead_rows} JOIN ${normalize_employee_ranges} USING (event_id) JOIN ${score_leads} USING (event_id)
), accepted AS (
    SELECT * EXCLUDE (contact_id, verdict),
           (SELECT coalesce(max(lead_id), 0) FROM accounts) + row_number() OVER (ORDER BY payload_id) AS lead_id,
           payload_id = max(payload_id) OVER (PARTITION BY contact_id) AS is_last
    FROM judged WHERE verdict = 'accepted'
)
SELECT payload_id, payloads.contact_id, coalesce(verdict, status) AS status, accepted.* EXCLUDE (payload_id, is_last),
       coalesce(is_last, false) AS updates_crm
FROM payloads LEFT JOIN judged USING (payload_id) LEFT JOIN accepted USING (payload_id)
