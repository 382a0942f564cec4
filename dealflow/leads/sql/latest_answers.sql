-- The parsed answer that counts for each event.
FROM ${parse_score_responses} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY response_id DESC) = 1
