-- Each event with its answer, its headcount and what the lead flow decides on it.
SELECT event_id, contact_id,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN answer.status IN ('no_text', 'bad_json', 'no_score') THEN 'no_score'
            WHEN answer.status = 'score_range' THEN 'score_range'
            WHEN employee_count IS NULL THEN 'bad_employees'
            WHEN length(company) > 120 OR length(industry) > 60 THEN 'too_long'
            ELSE 'accepted' END AS status,
       coalesce(company, '') AS company_name, coalesce(industry, '') AS industry,
       coalesce(numemployees, '') AS employee_range,
       employee_count, icp_score, bdr_snippet AS bdr_ai_snippet, lead_routing
FROM ${lead_rows}
JOIN ${normalize_employee_ranges} USING (event_id)
LEFT JOIN ${latest_answers} AS answer USING (event_id)
