SELECT contact_id, email, company,
       if(event_id IS NULL, c.icp_score, rtrim(rtrim(d.icp_score::VARCHAR, '0'), '.')) AS icp_score,
       if(event_id IS NULL, bdr_outreach_hook, bdr_ai_snippet) AS bdr_outreach_hook,
       if(event_id IS NULL, c.lead_routing, d.lead_routing) AS lead_routing,
       event_id IS NOT NULL AS updated
FROM crm_contacts c LEFT JOIN ${latest_decisions} d USING (contact_id)
