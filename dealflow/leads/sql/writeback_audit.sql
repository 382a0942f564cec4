SELECT d.contact_id, d.lead_routing AS expected_route, c.lead_routing AS stored_route,
       CASE WHEN c.contact_id IS NULL THEN 'no_contact' WHEN stored_route IS NULL THEN 'never_written' ELSE 'stale' END
           AS problem
FROM ${latest_decisions} d LEFT JOIN crm_contacts c ON c.contact_id = d.contact_id
WHERE stored_route IS DISTINCT FROM expected_route
