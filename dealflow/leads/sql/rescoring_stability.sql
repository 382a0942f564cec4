WITH steps AS (
    SELECT contact_id, response_id, icp_score, lead_routing,
           lead_routing <> lag(lead_routing) OVER (PARTITION BY contact_id ORDER BY response_id) AS changed
    FROM ${parse_score_responses} JOIN ${lead_rows} USING (event_id) WHERE status = 'ok'
)
SELECT contact_id, count(*) AS scored_responses, min(icp_score) AS min_score, max(icp_score) AS max_score,
       arg_min(lead_routing, response_id) AS first_route, arg_max(lead_routing, response_id) AS last_route,
       count(*) FILTER (changed) AS route_changes
FROM steps GROUP BY ALL HAVING count(*) > 1
