SELECT date_trunc('week', polled_at)::DATE AS week_start, hs_object_source AS lead_source, count(*) AS leads,
       count(*) FILTER (icp_score >= 75) AS bdr_priority,
       count(*) FILTER (icp_score >= 50 AND icp_score < 75) AS nurture,
       count(*) FILTER (icp_score < 50) AS disqualify, count(*) FILTER (icp_score IS NULL) AS unscored,
       avg(icp_score) AS avg_score
FROM ${lead_rows} LEFT JOIN ${latest_answers} USING (event_id) GROUP BY ALL
