SELECT model_name, date_trunc('week', responded_at AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS calls,
       count(*) FILTER (status = 'no_text') AS no_text, count(*) FILTER (status = 'bad_json') AS bad_json,
       count(*) FILTER (status = 'no_score') AS no_score, count(*) FILTER (status = 'score_range') AS score_range,
       avg((status = 'ok')::INT) AS usable_share, avg(icp_score) AS avg_score
FROM score_responses JOIN ${parse_score_responses} USING (response_id) GROUP BY ALL
